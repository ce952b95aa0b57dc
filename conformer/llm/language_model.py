"""Log-probabilities of texts under a log-bilinear model trained with noise-contrastive estimation.

The model predicts each token from vectors of the tokens before it, in two levels.  First comes a
class: one of the most frequent words, or a group of words with similar endings.  Within a group the
word follows, by vectors of its own.  The vocabulary holds every word frequent enough to learn from,
by exact counts over the whole training part, so it and the number of groups grow with the corpus.
All rarer words of a group share one place there and are told apart by their counts.  Every known word
and one unseen word per group thus have a probability, and together they sum to one.

The first parameters come from a bounded sample.  Every task then refines them on all of its training
texts, and the results are averaged.  Counts of the commonest words go to every task as a table of
bounded size; the others are looked up by a join.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.llm.sampling import held_out, sample_texts
from conformer.llm.text import text_bytes
from conformer.sources.scratch import stored

#: Stands for the end of a text; no word is empty.
END = b""


def tokens(texts: pa.Array) -> pa.ListArray:
    """The lower-case words of every text and its end, which is the empty piece after a last space."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.view(pa.string())))
    ended = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(texts, "", " "))
    split = pc.ascii_split_whitespace(ended)
    return pa.ListArray.from_arrays(split.offsets, split.values.view(pa.binary()))


def _endings(words: pa.Array) -> np.ndarray:
    """The last eight bytes of every word as a number that sorts like the reversed spelling."""
    last = pc.binary_slice(pc.binary_reverse(words), 0, 8).view(pa.string())
    return pc.ascii_rpad(last, 8, "\0").view(pa.binary()).cast(pa.binary(8)).view(pa.uint64()).to_numpy().byteswap()


@dataclass
class Vocabulary:
    """Rows of the vocabulary: single words first, then each group's shared place and its words.

    ``starts`` holds the row at which every group begins and, last, the number of rows; ``bounds`` the
    greatest reversed spelling of every group but the last.
    """

    rows: dict[bytes, int]
    starts: np.ndarray
    bounds: list[bytes]
    counts: np.ndarray

    @classmethod
    def of(cls, counts: dict[bytes, int], others: int, single: int = 60) -> Vocabulary:
        """A vocabulary of the words in ``counts``; ``others`` is how often all other words occur."""
        ranked = sorted(counts, key=lambda w: (-counts[w], w))
        alone = ranked[:single] if END in ranked[:single] else [END, *ranked[: single - 1]]
        grouped = sorted((w for w in ranked if w not in set(alone)), key=lambda w: w[::-1])
        groups = max(1, round(len(grouped) ** 0.5))
        cuts = [len(grouped) * g // groups for g in range(groups + 1)]
        rows, sizes, starts = {w: i for i, w in enumerate(alone)}, [counts.get(w, 0) for w in alone], []
        for low, high in zip(cuts, cuts[1:]):
            starts.append(len(sizes))
            rows |= {w: len(sizes) + 1 + i for i, w in enumerate(grouped[low:high])}
            sizes += [others / groups, *(counts[w] for w in grouped[low:high])]
        bounds = [grouped[c - 1][::-1] for c in cuts[1:-1]]
        return cls(rows, np.array([*starts, len(sizes)]), bounds, np.array(sizes) + 0.5)

    @property
    def single(self) -> int:
        return int(self.starts[0])

    def group(self, word: bytes) -> int:
        return bisect_right(self.bounds, word[::-1])

    def groups(self, words: pa.Array) -> np.ndarray:
        """The group of every word: by its last eight bytes, and by the whole word where a bound has the same ones."""
        bounds, ends = _endings(pa.array([b[::-1] for b in self.bounds], pa.binary())), _endings(words)
        found = np.searchsorted(bounds, ends, "right")
        unclear = np.flatnonzero(np.searchsorted(bounds, ends) < found)
        found[unclear] = [self.group(word) for word in words.take(pa.array(unclear)).to_pylist()]
        return found

    def lookup(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        """A function that finds the rows of words, and the places of those words that are not in the vocabulary.

        Words outside the vocabulary get the shared place of their group.
        """
        known, rows = pa.array(list(self.rows), pa.binary()), np.array(list(self.rows.values()), np.int64)

        def find(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            at = pc.index_in(words, value_set=known).fill_null(-1).to_numpy()
            found, others = rows[at], np.flatnonzero(at < 0)
            found[others] = self.starts[self.groups(words.take(pa.array(others)))]
            return found, others

        return find

    def classes(self) -> np.ndarray:
        """The class of every row: its own for single words, one for each group."""
        sizes = np.diff(self.starts)
        return np.r_[np.arange(self.single), self.single + np.repeat(np.arange(len(sizes)), sizes)]


@dataclass
class LogBilinear:
    """Vectors of context words by distance, and vectors and biases of predicted classes and words."""

    context: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    words: np.ndarray
    word_bias: np.ndarray

    @classmethod
    def start(cls, vocabulary: Vocabulary, size: int = 16, reach: int = 3) -> LogBilinear:
        """Parameters that predict every word by its frequency alone."""
        rng, rows, classes = np.random.default_rng(0), len(vocabulary.counts), vocabulary.classes()
        mass = np.bincount(classes, vocabulary.counts)
        vectors = lambda *shape: rng.normal(0, 0.1, (*shape, size)).astype(np.float32)
        return cls(
            vectors(reach, rows + 1),
            vectors(len(mass)),
            np.log(mass / mass.sum()).astype(np.float32),
            np.zeros((rows, size), np.float32),
            np.log(vocabulary.counts / mass[classes]).astype(np.float32),
        )

    def parts(self) -> list[np.ndarray]:
        return [self.context, self.output, self.bias, self.words, self.word_bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([p.ravel() for p in self.parts()])

    def with_flat(self, flat: np.ndarray) -> LogBilinear:
        cuts = np.cumsum([p.size for p in self.parts()])[:-1]
        made = [part.reshape(old.shape).astype(np.float32) for part, old in zip(np.split(flat, cuts), self.parts())]
        return replace(self, **dict(zip(("context", "output", "bias", "words", "word_bias"), made)))

    def hidden(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The predicted vector for each position ``at`` of a padded sequence of rows."""
        return sum(self.context[i][ids[at - 1 - i]] for i in range(len(self.context)))


def _normalised(hidden: np.ndarray, output: np.ndarray, bias: np.ndarray, right: np.ndarray, step: int = 512) -> np.ndarray:
    """Logarithms of the softmax of the outputs' scores for every row of ``hidden``, at the output ``right``.

    Few rows at a time and one array for all steps keep the scores in the processor's cache.
    """
    found = np.empty(len(hidden), np.float32)
    for i in range(0, len(hidden), step):
        scores = hidden[i : i + step] @ output.T
        scores += bias
        chosen, top = scores[np.arange(len(scores)), right[i : i + step]], scores.max(1)
        scores -= top[:, None]
        found[i : i + step] = chosen - top - np.log(np.exp(scores, out=scores).sum(1))
    return found


def _contrast(hidden: np.ndarray, target: np.ndarray, noise: np.ndarray, log_noise: np.ndarray, output: np.ndarray, bias: np.ndarray):
    """Gradients of noise-contrastive estimation, with noise shared by a batch: for outputs, biases and ``hidden``."""
    own = np.einsum("ij,ij->i", hidden, output[target]) + bias[target] - log_noise[target]
    other = hidden @ output[noise].T + bias[noise] - log_noise[noise]
    miss, false = 1 / (1 + np.exp(own.clip(-30, 30))), 1 / (1 + np.exp(-other.clip(-30, 30)))
    step = _summed(target, miss[:, None] * hidden, output) - _summed(noise, false.T @ hidden, output)
    bias_step = np.bincount(target, miss, len(bias)) - np.bincount(noise, false.sum(0), len(bias))
    return step, bias_step, miss[:, None] * output[target] - false @ output[noise]


def _summed(rows: np.ndarray, values: np.ndarray, like: np.ndarray) -> np.ndarray:
    width = like.shape[1]
    return np.bincount((rows[:, None] * width + np.arange(width)).ravel(), values.ravel(), like.size).reshape(like.shape)


class Trainer:
    """Refines a model text by text; steps follow AdaGrad."""

    def __init__(self, vocabulary: Vocabulary, model: LogBilinear, rate: float, seed: int, drawn: int = 32):
        self.vocabulary, self.model, self.rate, self.drawn = vocabulary, model, rate, drawn
        self.classes, self.rng = vocabulary.classes(), np.random.default_rng(seed)
        mass = np.bincount(self.classes, vocabulary.counts)
        self.shares = mass / mass.sum()
        self.squares = [np.full_like(p, 1e-2) for p in model.parts()]

    def _move(self, part: int, step: np.ndarray, rows: slice | int = slice(None)) -> None:
        square, table = self.squares[part][rows], self.model.parts()[part][rows]
        square += step**2
        table += self.rate * step / np.sqrt(square)

    def train(self, ids: np.ndarray, at: np.ndarray, batch: int = 16384) -> None:
        model, log_noise, found = self.model, np.log(self.drawn * self.shares).astype(np.float32), []
        for low in range(0, len(at), batch):
            block = at[low : low + batch]
            hidden, noise = model.hidden(ids, block), self.rng.choice(len(self.shares), self.drawn, p=self.shares)
            step, bias_step, back = _contrast(hidden, self.classes[ids[block]], noise, log_noise, model.output, model.bias)
            self._move(1, step / len(block))
            self._move(2, bias_step / len(block))
            for k, table in enumerate(model.context):
                self._move(0, _summed(ids[block - 1 - k], back, table) / len(block), k)
            found.append(hidden)
        self._train_words(ids[at], np.concatenate(found))

    def _train_words(self, rows: np.ndarray, hidden: np.ndarray) -> None:
        for low, high, inside in by_group(self.vocabulary, rows):
            if high - low < 2:
                continue
            shares = self.vocabulary.counts[low:high] / self.vocabulary.counts[low:high].sum()
            noise = self.rng.choice(high - low, self.drawn // 2, p=shares)
            step, bias_step, _ = _contrast(
                hidden[inside], rows[inside] - low, noise, np.log(len(noise) * shares).astype(np.float32),
                self.model.words[low:high], self.model.word_bias[low:high],
            )
            self._move(3, step / len(inside), slice(low, high))
            self._move(4, bias_step / len(inside), slice(low, high))


def by_group(vocabulary: Vocabulary, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """First and last row of every group that occurs in ``rows``, and the places where it does."""
    inside = np.flatnonzero(rows >= vocabulary.single)
    inside = inside[np.argsort(rows[inside], kind="stable")]
    ends = np.searchsorted(rows[inside], vocabulary.starts)
    for g in np.flatnonzero(np.diff(ends)):
        yield int(vocabulary.starts[g]), int(vocabulary.starts[g + 1]), inside[ends[g] : ends[g + 1]]


def log_probabilities(vocabulary: Vocabulary, model: LogBilinear, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Natural logarithms of the normalised probabilities of the rows at the positions ``at``."""
    rows, hidden = ids[at], model.hidden(ids, at)
    found = _normalised(hidden, model.output, model.bias, vocabulary.classes()[rows])
    for low, high, inside in by_group(vocabulary, rows):
        found[inside] += _normalised(hidden[inside], model.words[low:high], model.word_bias[low:high], rows[inside] - low)
    return found


def padded(model: LogBilinear, rows: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of texts of the given sizes, each after a run of the row that stands before any text, and the tokens' positions."""
    reach, before = len(model.context), model.context.shape[1] - 1
    at = np.arange(len(rows)) + reach * np.repeat(np.arange(1, len(sizes) + 1), sizes)
    ids = np.full(len(rows) + reach * len(sizes), before)
    ids[at] = rows
    return ids, at


def blocks(texts: Iterable[bytes], most: int = 100_000) -> Iterator[list[pa.Array]]:
    """The tokens of the texts, in lists of about ``most`` tokens; a longer text has a list of its own."""
    held, n = [], 0
    for some in batched(texts, 64):
        for text in tokens(pa.array(some, pa.binary())):
            split = text.values
            if held and n + len(split) > most:
                yield held
                held, n = [], 0
            held.append(split)
            n += len(split)
    if held:
        yield held


def training_rows(vocabulary: Vocabulary, model: LogBilinear, texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Padded rows of the texts and their tokens' positions, block by block."""
    find = vocabulary.lookup()
    for block in blocks(texts):
        yield padded(model, find(pa.concat_arrays(block))[0], [len(t) for t in block])


def starting_model(vocabulary: Vocabulary, texts: list[bytes], passes: int = 6) -> LogBilinear:
    """First parameters, from a sample of texts."""
    model = LogBilinear.start(vocabulary)
    rows = list(training_rows(vocabulary, model, texts))
    for i in range(passes):  # each pass takes smaller steps
        trainer = Trainer(vocabulary, model, rate=0.3 / (1 + i), seed=i)
        for ids, at in rows:
            trainer.train(ids, at, batch=4096)
    return model


def _counted(train: DataFrame) -> DataFrame:
    """How often every word occurs in the training texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = tokens(batch.column(0)).values.value_counts()
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["word", "n"])

    return stored(train.mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "counts")


def _refined(train: DataFrame, vocabulary: Vocabulary, start: LogBilinear) -> LogBilinear:
    """The model after one pass over all training texts: every task's parameters, averaged by its tokens."""
    shared = train.sparkSession.sparkContext.broadcast((vocabulary, start))

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, start = shared.value
        model, seen = start.with_flat(start.flat()), 0
        trainer = Trainer(vocabulary, model, rate=0.1, seed=1 + TaskContext.get().partitionId())
        for batch in batches:
            for ids, at in training_rows(vocabulary, model, (value.as_py() for value in batch.column(0))):
                trainer.train(ids, at)
                seen += len(at)
        if seen:
            yield _parameters(seen, model.flat())

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weight = 0.0, 0
        for batch in batches:
            for n, flat in zip(batch.column(0), batch.column(1)):
                total = total + n.as_py() * np.frombuffer(flat.as_py(), "<f4").astype(float)
                weight += n.as_py()
        if weight:
            yield _parameters(weight, total / weight)

    kind = "n bigint, parameters binary"
    found = stored(train.mapInArrow(refine, kind), "parameters")
    # Averages of averages, so that the driver gets four rows however many tasks there were.
    rows = found.coalesce(64).mapInArrow(average, kind).repartition(4).mapInArrow(average, kind).collect()
    if not rows:
        return start
    return start.with_flat(np.average([np.frombuffer(r["parameters"], "<f4") for r in rows], 0, [r["n"] for r in rows]))


def _parameters(n: int, flat: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([n], pa.int64()), pa.array([flat.astype("<f4").tobytes()], pa.binary())], ["n", "parameters"])


def _commonest(counts: DataFrame, most: int) -> dict[bytes, int]:
    """At most ``most`` words with their counts: all words above the lowest level of counts that fits."""
    level = F.floor(8 * F.log2("n"))
    sizes = {r["level"]: r["n"] for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("n")).collect()}
    taken, least = 0, None
    for at in sorted(sizes, reverse=True):
        taken += sizes[at]
        if taken > most:
            break
        least = at
    if least is None:
        return {}
    return {bytes(r["word"]): r["n"] for r in counts.filter(level >= least).collect()}


def _shared_places(counts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Of every row, the logarithm of what its shared place holds; zero where a word has its own row."""
    shared = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        find, held = vocabulary.lookup(), np.zeros((2, len(vocabulary.starts) - 1), np.int64)
        for batch in batches:
            rows, others = find(batch.column(0))
            groups = np.searchsorted(vocabulary.starts, rows[others])
            np.add.at(held[0], groups, batch.column(1).to_numpy()[others])
            np.add.at(held[1], groups, 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(held.shape[1]), pa.int64()), *map(pa.array, held)], ["g", "n", "words"])

    sums = counts.select("word", "n").mapInArrow(run, "g bigint, n bigint, words bigint").groupBy("g").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    found = np.zeros(len(vocabulary.counts))
    found[vocabulary.starts[:-1]] = np.log10(0.5)
    for r in sums.collect():
        found[vocabulary.starts[r["g"]]] = np.log10(r["n"] + 0.5 * (r["words"] + 1))
    return found


def score_texts(docs: DataFrame, folds: int = 5, fold_held: int = 1, sample: int = 1500, common: int = 200_000) -> DataFrame:
    """Log10 probability of every whole text, with its unigram baseline.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.  Documents of the
    fold ``fold_held`` are scored but not learned from.  ``sample`` bounds the texts that the starting
    parameters are fitted on, ``common`` the words whose counts are sent to every task; counts
    cover all training texts.  The vocabulary holds the common words that occur at least a tenth of
    the square root of all tokens.  NULL and empty texts consist of their end alone.
    """
    train = docs.filter(~held_out(docs, folds, fold_held)).select("doc_id", text_bytes(docs).alias("text"))
    counts = _counted(train.select("text"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = _commonest(counts, common)
    named = {w: n for w, n in top.items() if n >= 0.1 * total**0.5}
    vocabulary = Vocabulary.of(named, total - sum(named.values()))
    model = _refined(train.select("text"), vocabulary, starting_model(vocabulary, sample_texts(train, sample)))
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model, top, _shared_places(counts, vocabulary)))

    source = docs.select(docs["doc_id"], held_out(docs, folds, fold_held).alias("held_out"), text_bytes(docs).alias("text"))
    names = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "score", "word", "times", "grouped"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model, top, places = shared.value
        find, logs = vocabulary.lookup(), {w: float(np.log10(n + 0.5)) for w, n in top.items()}
        row_logs = np.full(len(vocabulary.counts), np.nan)
        row_logs[list(vocabulary.rows.values())] = [logs.get(w, np.nan) for w in vocabulary.rows]
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            low = 0
            for split in blocks(value.as_py() for value in batch.column(2)):
                part = batch.slice(low, len(split))
                low += len(split)
                sizes = np.array([len(t) for t in split])
                words = pa.concat_arrays(split)
                found, others = find(words)
                ids, at = padded(model, found, sizes)
                value = log_probabilities(vocabulary, model, ids, at) / np.log(10) - places[ids[at]]
                known = row_logs[found]
                known[others] = [logs.get(w, np.nan) for w in words.take(pa.array(others)).to_numpy(zero_copy_only=False)]
                rare = np.isnan(known)
                known[rare] = 0
                value += np.where(places[ids[at]] != 0, known, 0)
                starts = np.cumsum(sizes) - sizes
                sums = [np.add.reduceat(x, starts) for x in (known, value)]
                n_rare = np.add.reduceat(rare.astype(np.int64), starts)
                rows = row + np.arange(len(split))
                row += len(split)
                none = lambda n, kind: pa.nulls(n, kind)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), part.column(0), part.column(1), pa.array(sizes), pa.array(sizes - n_rare), *map(pa.array, sums), none(len(split), pa.binary()), none(len(split), pa.int64()), none(len(split), pa.bool_())],
                    names,
                )
                unknown = words.filter(pa.array(rare)).to_numpy(zero_copy_only=False)
                seen = Counter(zip(np.repeat(rows, n_rare).tolist(), unknown))
                if seen:
                    n = len(seen)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r for r, _ in seen], pa.int64()), none(n, part.column(0).type), none(n, pa.bool_()), none(n, pa.int64()), none(n, pa.int64()), none(n, pa.float64()), none(n, pa.float64()), pa.array([w for _, w in seen], pa.binary()), pa.array(list(seen.values()), pa.int64()), pa.array([w not in vocabulary.rows for _, w in seen], pa.bool_())],
                        names,
                    )

    kind = source.schema["doc_id"].dataType.simpleString()
    scored = stored(
        source.mapInArrow(run, f"row bigint, doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base double, score double, word binary, times bigint, grouped boolean"),
        "scores",
    )
    looked_up = scored.filter("word IS NOT NULL").select("row", "word", "times", "grouped").join(counts, "word", "left")
    log_count = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    rest = looked_up.groupBy("row").agg(
        F.sum(log_count).alias("rare"),
        F.sum(F.when(F.col("grouped"), log_count)).alias("rare_shares"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    rare, rare_shares = F.coalesce("rare", F.lit(0.0)), F.coalesce("rare_shares", F.lit(0.0))
    scale = float(np.log10(total + 0.5 * (distinct + 1)))
    return (
        scored.filter("word IS NULL").drop("word", "times", "grouped").join(rest, "row", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("base") + rare - F.col("n_tokens") * scale).alias("base_score"),
            (F.col("score") + rare_shares).alias("score"),
        )
    )
