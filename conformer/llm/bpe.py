"""Byte-level BPE encoding and decoding with forced boundaries.

Two bytes that stand side by side in no vocabulary token can never be merged, so a text may be cut
between them.  The fragments are encoded independently, each distinct fragment once per worker,
and their ids concatenated.  A cut is made only where the pre-tokenizer's pattern also restarts:
after white space its choice depends on what follows, and an apostrophe after a symbol would start
a contraction, so neither place is cut.  Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from conformer.llm.text import Memo, byte_alphabet, map_texts

#: A word with its leading space, which the pre-tokenizer leaves whole.
WORD = re.compile(rb" ?[A-Za-z]+")
#: White space beyond ASCII, whose last byte may also end a letter.
WIDE_SPACE = re.compile("[\x85\xa0  -     　]")


class FragmentBpe:
    """Encodes and decodes whole texts through independently encoded fragments."""

    def __init__(self, config: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(config)
        self.library.no_truncation()
        self.library.no_padding()
        alphabet = byte_alphabet()
        parsed = json.loads(config)
        self.model, self.space = self.library.model, next(c for c, b in alphabet.items() if b == 0x20)
        self.id_bytes = {i: bytes(alphabet[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
        self.id_bytes |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        joined = np.zeros((256, 256), bool)
        for token in self.id_bytes.values():
            b = np.frombuffer(token, np.uint8)
            joined[b[:-1], b[1:]] = True
        joined[:, 0x80:0xC0] = True
        joined[[*range(9, 14), *range(28, 33)], :] = True
        plain = np.array([chr(b).isalnum() and b < 0x80 for b in range(256)])
        joined[~plain, ord("'")] = True
        self.cut = ~joined.ravel()
        self.ascii_cut = self.cut & (np.arange(65536) < 0x8000)
        self.known = Memo(self._encode)

    def _encode(self, fragment: bytes) -> tuple[int, str, bytes]:
        if WORD.fullmatch(fragment):
            ids = [t.id for t in self.model.tokenize(fragment.decode().replace(" ", self.space))]
        else:
            ids = self.library.encode(fragment.decode("utf-8", "replace"), add_special_tokens=False).ids
        return len(ids), ",".join(map(str, ids)), self.decode_bytes(ids)

    def decode_bytes(self, ids: list[int]) -> bytes:
        table = self.id_bytes
        return b"".join([table[i] for i in ids])

    def fragments(self, text: bytes) -> list[bytes]:
        """The pieces of ``text`` between certain cuts."""
        if len(text) < 2:
            return [text] if text else []
        b = np.frombuffer(text, np.uint8)
        pairs = b[:-1].astype(np.uint16)
        pairs <<= 8
        pairs |= b[1:]
        wide = not text.isascii() and WIDE_SPACE.search(text.decode("utf-8", "replace"))
        ends = (np.flatnonzero((self.ascii_cut if wide else self.cut)[pairs]) + 1).tolist()
        return [text[i:j] for i, j in zip([0, *ends], [*ends, len(text)])]

    def encode(self, text: bytes) -> list[int]:
        joined = ",".join([self.known[f][1] for f in self.fragments(text)])
        return [int(i) for i in joined.split(",")] if joined else []

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def digests(self, texts: list[bytes]) -> tuple[list, list, list]:
        """Per text: number of ids, digest of the ids, digest of the decoded text."""
        counts, ids, decoded = [], [], []
        for text in texts:
            parts = [self.known[f] for f in self.fragments(text)]
            counts.append(sum([p[0] for p in parts]))
            ids.append(hashlib.sha256(",".join([p[1] for p in parts]).encode()).hexdigest())
            back = b"".join([p[2] for p in parts]).decode("utf-8", "replace")
            decoded.append(hashlib.sha256(back.encode()).hexdigest())
        return counts, ids, decoded


@lru_cache(maxsize=2)
def fragment_bpe(config: str) -> FragmentBpe:
    """One encoder per worker and vocabulary, kept between tasks."""
    return FragmentBpe(config)


def encode_decode(docs: DataFrame, config: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256.

    ``config`` is the content of a tokenizers JSON file with a byte-level BPE model.  NULL and
    empty texts have no ids.  ``ids_sha256`` is over the decimal ids joined by commas,
    ``decoded_sha256`` over the decoded text in UTF-8.
    """
    shared = docs.sparkSession.sparkContext.broadcast(config)
    fields = {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}
    return map_texts(docs, fields, lambda: fragment_bpe(shared.value).digests)
