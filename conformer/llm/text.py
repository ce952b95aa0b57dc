"""Whole-text functions over documents, run on Arrow batches inside Spark tasks.

Texts reach the functions as UTF-8 bytes: ``bytes.split()`` cuts at exactly the six ASCII white
space bytes and ``bytes.lower()`` changes only A-Z, which is what "word" and "lower case" mean in
this package.  A NULL text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
}

TextFunction = Callable[[list[bytes]], Sequence[Sequence]]


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it (in any case)."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_bytes(docs: DataFrame):
    return F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary")


def map_texts(docs: DataFrame, fields: dict[str, str], make: Callable[[], TextFunction]) -> DataFrame:
    """One row per document: its ``doc_id`` and the columns ``fields`` computed from its text.

    ``make`` runs once per task and returns a function from a list of texts to one sequence per
    field.  Other columns of ``docs`` are not read.
    """
    source = docs.select(docs["doc_id"], text_bytes(docs).alias("text"))
    schema = T.StructType([source.schema["doc_id"]]).simpleString()[7:-1]
    ddl = ", ".join([schema.replace(":", " ", 1), *(f"{n} {t}" for n, t in fields.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = make()
        for batch in batches:
            columns = rate(batch.column(1).to_pylist())
            arrays = [pa.array(c, ARROW[t]) for c, t in zip(columns, fields.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["doc_id", *fields])

    return source.mapInArrow(run, ddl)


def expand_texts(docs: DataFrame, fields: dict[str, str], make: Callable[[], Callable[[bytes], list[tuple]]]) -> DataFrame:
    """Any number of rows per document, each with its ``doc_id`` and the columns ``fields``."""
    source = docs.select(docs["doc_id"], text_bytes(docs).alias("text"))
    schema = T.StructType([source.schema["doc_id"]]).simpleString()[7:-1]
    ddl = ", ".join([schema.replace(":", " ", 1), *(f"{n} {t}" for n, t in fields.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = make()
        for batch in batches:
            made = [expand(text) for text in batch.column(1).to_pylist()]
            at = [i for i, rows in enumerate(made) for _ in rows]
            columns = list(zip(*(row for rows in made for row in rows))) or [()] * len(fields)
            arrays = [pa.array(c, ARROW[t]) for c, t in zip(columns, fields.values(), strict=True)]
            ids = batch.column(0).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *arrays], ["doc_id", *fields])

    return source.mapInArrow(run, ddl)


def filter_texts(docs: DataFrame, make: Callable[[], Callable[[list[bytes]], Sequence[bool]]]) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the function accepts."""
    at = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = make()
        for batch in batches:
            texts = [x or b"" for x in batch.column(at).cast(pa.binary()).to_pylist()]
            yield batch.filter(pa.array(accept(texts), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def annotate_texts(docs: DataFrame, name: str, fields: dict[str, str], make: Callable[[], TextFunction]) -> DataFrame:
    """All rows and columns of ``docs``, and a struct column ``name`` with ``fields`` computed from the text."""
    at = [c.lower() for c in docs.columns].index("text")
    made = T.StructType.fromDDL(", ".join(f"{n} {t}" for n, t in fields.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate = make()
        for batch in batches:
            texts = [x or b"" for x in batch.column(at).cast(pa.binary()).to_pylist()]
            arrays = [pa.array(c, ARROW[t]) for c, t in zip(rate(texts), fields.values(), strict=True)]
            found = pa.StructArray.from_arrays(arrays, list(fields))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(name, made)]))


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Memo(dict):
    """A cache of values computed by ``fill``, holding at most ``limit`` recently used entries.

    Look-ups of known keys cost one dictionary access.  When half the limit is reached, the entries
    become the older half and those still in use move back one by one.  The limit bounds a
    worker's memory; the values do not depend on it.
    """

    def __init__(self, fill: Callable, limit: int = 500_000, longest: int = 64):
        super().__init__()
        self.fill, self.half, self.longest, self.older = fill, limit // 2, longest, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.fill(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
