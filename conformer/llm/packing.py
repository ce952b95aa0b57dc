"""Best-fit-decreasing packing of tokenized documents into sequences of fixed length.

Best-fit decreasing takes documents from the longest to the shortest and puts each into the fullest
sequence that still has room.  Which documents share a length does not matter to it, so the whole
decision depends only on how many pieces there are of each length: at most ``capacity`` numbers,
whatever the size of the corpus.  The packer works through that histogram with a segment tree over
the room left in open sequences, and places runs of equal pieces into runs of equally full
sequences.  Every piece then finds its own place from its length and its number among the pieces
of that length, which Spark counts per task and sums over tasks.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from conformer.llm.text import Memo, byte_alphabet, expand_texts
from conformer.sources.scratch import stored


#: Words of Latin letters and ASCII signs, and their runs of one kind.  Such a tokenizer cuts between
#: the kinds, except in contractions and special tokens, so words with ' or <| are left whole.
LETTERS, SIGNS = rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])", rb"[!-&(-@[-`{-~]"
PLAIN = re.compile(rb"(?!.*<\|)(?:%b|%b)+" % (LETTERS, SIGNS))
SIGNS_ONLY = re.compile(SIGNS)
RUNS = re.compile(rb"%b+|%b+" % (LETTERS, SIGNS))


class WordIds:
    """Token ids of whole texts for lower-casing tokenizers that never look across white space.

    Each distinct word, or run of letters or signs in it, is encoded once per worker; its ids are
    kept as little-endian unsigned 32-bit numbers, so that a text's ids are the joined bytes of its
    words.
    """

    def __init__(self, config: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(config)
        self.library.no_truncation()
        self.library.no_padding()
        self.model = self.library.model
        self.shown = {b: c for c, b in byte_alphabet().items()}
        self.known, self.runs = Memo(self._word), Memo(self._run)

    def _word(self, word: bytes) -> bytes:
        if not PLAIN.fullmatch(word):
            return self._encode(word)
        return b"".join([self.runs[r] for r in RUNS.findall(word.lower())])

    def _run(self, run: bytes) -> bytes:
        """Ids of a run of letters, which the merges take whole, or of signs."""
        if not SIGNS_ONLY.match(run):
            lowered = run.decode().lower()
            shown = lowered if run.isascii() else "".join([self.shown[b] for b in lowered.encode()])
            return np.array([t.id for t in self.model.tokenize(shown)], "<u4").tobytes()
        return self._encode(run)

    def _encode(self, word: bytes) -> bytes:
        ids = self.library.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        known = self.known
        return b"".join([known[w] for w in text.split()])


@lru_cache(maxsize=2)
def word_ids(config: str) -> WordIds:
    """One encoder per worker and vocabulary, kept between tasks."""
    return WordIds(config)


def cut_pieces(docs: DataFrame, config: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length, ids_crc32.

    Also returns ``task`` and ``number``: the piece is the ``number``-th of its length in that task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(config)
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity
    fields = {"piece": "int", "start": "bigint", "length": "bigint", "ids_crc32": "bigint", "task": "int", "number": "bigint"}

    def make():
        words, task = word_ids(shared.value), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)

        def expand(text: bytes) -> list[tuple]:
            ids = words.encode(text) + end
            rows = []
            for piece, at in enumerate(range(0, len(ids), step)):
                part = ids[at : at + step]
                length = len(part) // 4
                rows.append((piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                seen[length] += 1
            return rows

        return expand

    return expand_texts(docs, fields, make)


class RoomTree:
    """Segment tree over amounts of room: which amounts have open sequences."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.open = bytearray(2 * self.size)

    def set(self, room: int, is_open: bool) -> None:
        i = self.size + room
        self.open[i] = is_open
        while i > 1:
            i >>= 1
            self.open[i] = self.open[2 * i] | self.open[2 * i + 1]

    def tightest(self, need: int) -> int | None:
        """The smallest open amount of at least ``need``."""
        i = self.size + need
        if self.open[i]:
            return need
        while i > 1:
            if not i & 1 and self.open[i + 1]:
                i += 1
                while i < self.size:
                    i = 2 * i if self.open[2 * i] else 2 * i + 1
                return i - self.size
            i >>= 1
        return None


def best_fit_runs(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length.

    Rows are (length, first, sequence, offset, each): pieces ``first``, ``first + 1``, ... of a
    length, up to the next row's first, fill ``sequence``, ``sequence + 1``, ... from ``offset`` on,
    ``each`` of them in one sequence.  Rows are sorted by length and first.  Their number is bounded
    by the square of ``capacity``, not by the number of pieces.
    """
    tree, rooms, runs, sequences = RoomTree(capacity), {}, [], 0

    def leave(room: int, start: int, size: int) -> None:
        if room and size:
            rooms.setdefault(room, []).append((start, size))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room = capacity
                start, size = sequences, -(-left // (capacity // length))
                sequences += size
            else:
                start, size = rooms[room].pop()
                if not rooms[room]:
                    tree.set(room, False)
            # A sequence stays the tightest fit for equal pieces until no more of them fit.
            each = room // length
            full = min(size, left // each)
            rest = left - full * each if full < size else 0
            runs.append((length, first, start, capacity - room, each))
            leave(room - each * length, start, full)
            if rest:
                leave(room - rest * length, start + full, 1)
            leave(room, start + full + bool(rest), size - full - bool(rest))
            taken = full * each + rest
            first, left = first + taken, left - taken
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def place(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pieces with the sequence and offset that best-fit decreasing gives them.

    ``pieces`` must be stored: its ``task`` and ``number`` are read more than once.
    """
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = pieces.sparkSession.sparkContext.broadcast(best_fit_runs(counts, capacity))
    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = runs.value
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            at = table[np.searchsorted(keys, length << 44 | number, side="right") - 1]
            within = number - at[:, 1]
            sequence, offset = at[:, 2] + within // at[:, 4], at[:, 3] + within % at[:, 4] * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    kept = ranked.select("doc_id", "piece", "start", "length", "ids_crc32").schema
    return ranked.mapInArrow(run, kept.add("sequence_id", "long").add("offset", "long"))


def pack(docs: DataFrame, config: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """All documents packed into sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row per piece.
    ``config`` is the content of a tokenizers JSON file; ``end_id`` follows every document, so NULL
    and empty texts give one piece of length 1.  Only documents longer than ``capacity`` are cut.
    """
    return place(stored(cut_pieces(docs, config, capacity, end_id), "pieces"), capacity)
