"""Token counts at every prefix of a text, for sentencepiece BPE models.

The encoding of a prefix ends with one token, and what stands before that token is the encoding of
a shorter prefix.  So the counts of all prefixes follow from left to right: try the pieces that end
at a position and take the one that the merge order allows after the last token of the shorter
prefix.  Afterwards the length of any prefix, or the longest prefix within a token budget, is a
look-up instead of another encoding.

No piece continues after a word into the next space or sign, so the counts of a text are those of its
fragments one after another, and each distinct fragment is counted once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate

from pyspark.sql import DataFrame

from conformer.llm.text import Memo, map_texts

SPACE = "▁"


class PrefixCounter:
    """Exact token counts of text prefixes under one sentencepiece BPE model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        special = (library.is_control, library.is_unknown, library.is_byte, library.is_unused)
        self.score = {
            library.id_to_piece(i): library.get_score(i)
            for i in range(library.get_piece_size())
            if not any(test(i) for test in special)
        }
        self.longest = max(map(len, self.score))
        self.cut = self._cut()
        self.follows = Memo(lambda pair: self.merged(pair[0] + pair[1]) == list(pair))
        self.known = Memo(self._count, 1_000_000)

    def _cut(self) -> re.Pattern:
        """Fragments: spaces, signs and letters in this order, or one character that no piece joins to another."""
        pairs = {pair for piece in self.score for pair in zip(piece, piece[1:])}
        joined = {c for pair in pairs for c in pair} - {SPACE}
        letters = {c for c in joined if c.isalpha()}
        while more := {b for a, b in pairs if a in letters} - letters - {SPACE}:
            letters |= more
        word, sign = (f"[{''.join(map(re.escape, sorted(part)))}]" if part else "(?!)" for part in (letters, joined - letters))
        return re.compile(f"{SPACE}+{sign}*{word}*|{sign}+{word}*|{word}+|.", re.DOTALL)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: the best-scored neighbours are merged first."""
        parts = list(text)
        while True:
            best = max(
                ((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score),
                default=None,
            )
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def cost(self, piece: str) -> int:
        """Tokens of a piece; a character outside the vocabulary is written as its bytes."""
        return 1 if piece in self.score else len(piece.encode())

    def _count(self, fragment: str) -> Sequence[int]:
        """Counts of the prefixes of ``fragment``, one for each character."""
        counts, last, score, follows, begin = [0], [""], self.score, self.follows, 0
        for end in range(1, len(fragment) + 1):
            # Only one piece is allowed; mostly the last one grew.
            piece = fragment[begin:end]
            if piece not in score or begin and not follows[last[begin], piece]:
                begin = self._begin(fragment, end, last)
                piece = fragment[begin:end]
            counts.append(counts[begin] + self.cost(piece))
            last.append(piece)
        return bytes(counts[1:]) if max(counts) < 256 else counts[1:]

    def _begin(self, fragment: str, end: int, last: list[str]) -> int:
        """Where the piece that ends the encoding of ``fragment[:end]`` begins."""
        for begin in range(max(0, end - self.longest), end - 1):
            piece = fragment[begin:end]
            if piece in self.score and (not begin or self.follows[last[begin], piece]):
                return begin
        return end - 1

    def fragments(self, text: str) -> list[str]:
        return self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def total(self, text: str) -> int:
        """Number of tokens of the whole text."""
        known = self.known
        return sum([known[f][-1] for f in self.fragments(text)])

    def prefixes(self, text: str) -> list[int]:
        """Number of tokens of every prefix of ``text``, the empty one first."""
        parts = [self.known[f] for f in self.fragments(text)]
        before = accumulate((p[-1] for p in parts), initial=0)
        return [0] + [b + c for b, p in zip(before, parts) for c in p][1:]

    def fitting(self, text: str, budget: int) -> int:
        """Length in characters of the longest prefix of at most ``budget`` tokens."""
        at, used = -1, 0
        for fragment in self.fragments(text):
            counts = self.known[fragment]
            if used + counts[-1] > budget:
                inside = [i for i, c in enumerate(counts, 1) if used + c <= budget]
                return max(0, at + (inside[-1] if inside else 0))
            at, used = at + len(fragment), used + counts[-1]
        return max(0, at)


@lru_cache(maxsize=2)
def prefix_counter(model: bytes) -> PrefixCounter:
    """One counter per worker and model, kept between tasks."""
    return PrefixCounter(model)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096) -> DataFrame:
    """Exact token count of every whole text: doc_id, n_bytes, n_tokens, over_limit, fitting_chars.

    ``model`` is the content of a sentencepiece BPE model file.  ``over_limit`` tells texts of more
    than ``limit`` tokens, ``fitting_chars`` how many of a text's characters fit in the limit.  NULL
    and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = {"n_bytes": "bigint", "n_tokens": "bigint", "over_limit": "boolean", "fitting_chars": "bigint"}

    def make():
        counter = prefix_counter(shared.value)

        def rate(texts: list[bytes]) -> tuple[list, ...]:
            whole = [t.decode("utf-8", "replace") for t in texts]
            totals = [counter.total(t) for t in whole]
            fit = [len(t) if n <= limit else counter.fitting(t, limit) for t, n in zip(whole, totals)]
            return [len(t) for t in texts], totals, [n > limit for n in totals], fit

        return rate

    return map_texts(docs, fields, make)
