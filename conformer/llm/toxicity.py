"""Toxicity by compression distance between toxic and ordinary text.

Two zstandard dictionaries of equal size are made from labelled texts.  Both hold the common wording; one
adds the words and phrases that toxic texts use more often than ordinary ones, the other the reverse.  How
often wording occurs on either side counts, so an insult that an ordinary text quotes stays toxic, and
a phrase can be toxic although all its words are ordinary.

Every word of a text and every run of a few words is a window: it is compressed with both dictionaries, and
the bytes that the toxic one saves say how much it belongs to toxic text.  zstandard stores very
short input as it is, so a window repeats its words up to a fixed length.  The windows that save most decide a
text, with weights and a threshold calibrated on labelled texts that the dictionaries had not seen.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.llm.sampling import fold, held_out, labelled_texts
from conformer.llm.text import Memo, map_texts

WINDOW = 80
#: Words in a run, and from one run to the next: every phrase of up to ``LONGEST`` words lies whole in some run.
RUN, STEP, LONGEST = 8, 6, 3
TOP_WORDS, TOP_RUNS = 3, 2
#: zstandard finds no match that starts in the last bytes of a dictionary.
END = b" " * 16
#: Bytes that remain of a window even if its dictionary holds the word; only what is above can be saved.
KNOWN = 16
MARKS = b".,;:!?|\"'()[]{}#*$%&<>"


def window_words(text: bytes) -> list[bytes]:
    return [w for w in (x.strip(MARKS) for x in text.lower().split()) if w]


def phrases(words: list[bytes], n: int) -> list[bytes]:
    return words if n == 1 else [b" ".join(words[i : i + n]) for i in range(len(words) - n + 1)]


@dataclass
class Distance:
    """Dictionary contents, and weights of the best windows; usable in any process."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray

    def compressors(self) -> tuple:
        import zstandard as zs

        plan = zs.ZstdCompressionParameters(
            window_log=15, hash_log=14, chain_log=14, search_log=4, min_match=4, target_length=32,
            strategy=zs.STRATEGY_LAZY, write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        made = []
        for content in (self.ordinary, self.toxic):
            known = zs.ZstdCompressionDict(content or b" " * 8, dict_type=zs.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=plan)
            made.append(zs.ZstdCompressor(dict_data=known, compression_params=plan).compress)
        return tuple(made)

    def measure(self):
        """A function from texts to the savings of their best words and best runs, most first."""
        ordinary, toxic = self.compressors()

        def sizes(words: bytes) -> tuple[int, int]:
            window = b" " + words + b" "
            window *= WINDOW // len(window) + 1
            return len(ordinary(window)), len(toxic(window))

        def saved(words: bytes) -> int:
            plain, rude = sizes(words)
            return plain - rude

        def share(word: bytes) -> float:
            plain, rude = sizes(word)
            return (plain - rude) / max(3, plain - KNOWN)

        shares = Memo(share)

        def best(texts: list[bytes]) -> np.ndarray:
            found = np.zeros((len(texts), TOP_WORDS + TOP_RUNS))
            for i, text in enumerate(texts):
                words = window_words(text)
                top = sorted([shares[w] for w in words], reverse=True)[:TOP_WORDS]
                found[i, : len(top)] = top
                starts = range(0, max(1, len(words) - RUN + STEP), STEP) if words else ()
                top = sorted([saved(b" ".join(words[j : j + RUN])) for j in starts], reverse=True)[:TOP_RUNS]
                found[i, TOP_WORDS : TOP_WORDS + len(top)] = top
            return found

        return best

    def scorer(self):
        best, weights = self.measure(), self.weights
        return lambda texts: 1 / (1 + np.exp(-(weights[0] + best(texts) @ weights[1:]).clip(-50, 50)))


def _typical(own: list[list[bytes]], other: list[list[bytes]], least: float = 12.0, times: float = 4.0) -> list[bytes]:
    """Wording at least ``times`` as frequent in ``own`` as in ``other`` texts, the clearest first.

    Clearness is the log-likelihood ratio of the two frequencies, at least ``least``.  A phrase counts only
    if no wording inside it is clearer.
    """
    n_own, n_other = len(own), len(other)
    few = max(2, int(np.ceil(least / (2 * np.log((n_own + n_other) / n_own)))))
    clear: dict[bytes, float] = {}
    often: set[bytes] = set()
    ranked = []
    for n in range(1, LONGEST + 1):
        counts = Counter()
        for words in own:
            inner = phrases(words, n - 1) if n > 1 else []
            counts.update({p for i, p in enumerate(phrases(words, n)) if n == 1 or (inner[i] in often and inner[i + 1] in often)})
        often = {p for p, c in counts.items() if c >= few}
        there = Counter()
        for words in other:
            there.update(often.intersection(phrases(words, n)))
        for p in often:
            x, y = counts[p], there[p]
            usual = (x + y) / (n_own + n_other)
            ratio = 0.0
            if x * n_other >= times * y * n_own:
                ratio = 2 * (x * np.log(x / n_own / usual) + (y * np.log(y / n_other / usual) if y else 0))
            within = max(clear[p.split(b" ", 1)[1]], clear[p.rsplit(b" ", 1)[0]]) if n > 1 else 0.0
            clear[p] = max(ratio, within)
            if ratio >= max(least, within):
                ranked.append((-ratio, p))
    return [p for _, p in sorted(ranked)]


def _content(wording: list[bytes], room: int) -> bytes:
    """As much wording as fits, the first last, where matches are cheapest."""
    ends = np.cumsum([len(w) + 1 for w in wording])
    return b"".join(b" " + w for w in reversed(wording[: int(np.searchsorted(ends, room, "right"))]))


def _dictionaries(toxic: list[list[bytes]], ordinary: list[list[bytes]], shared: int = 16_000, own: int = 12_000) -> tuple[bytes, bytes]:
    rude, plain = _typical(toxic, ordinary), _typical(ordinary, toxic)
    usual, special = Counter(w for t in ordinary for w in set(t)), {*rude, *plain}
    common = [w for w, _ in sorted(usual.items(), key=lambda x: (-x[1], x[0])) if w not in special]
    both, first = _content(common, shared), _content(rude, own)
    rest = common[both.count(b" ") :]
    return both + first + END, both + _content(plain + rest, len(first)) + END


def _calibrated(x: np.ndarray, y: np.ndarray, threshold: float) -> np.ndarray:
    """Logistic weights, none negative, under which the best cut has the score ``threshold``.

    A missed toxic text counts twice as much as an ordinary one taken for toxic.
    """
    scale = x.std(0) + 1e-9
    used = np.arange(x.shape[1])
    while True:
        z = np.c_[np.ones(len(x)), x[:, used] / scale[used]]
        w, ridge = np.zeros(z.shape[1]), np.diag([1e-3, *[1.0] * len(used)])
        for _ in range(25):
            p = 1 / (1 + np.exp(-(z @ w).clip(-30, 30)))
            w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (p - y) + ridge @ w)
        if (w[1:] >= 0).all():
            break
        used = np.delete(used, np.argmin(w[1:]))
    weight = np.zeros(x.shape[1])
    weight[used] = w[1:] / scale[used]
    value = x @ weight
    cuts = np.unique(value)
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts + 0.5
    right = np.array([3 * y[value > c].sum() / ((value > c).sum() + 2 * y.sum()) for c in cuts])
    good = cuts[right >= right.max() - 1e-9]
    return np.r_[np.log(threshold / (1 - threshold)) - (good[0] + good[-1]) / 2, weight]


def train(toxic: list[bytes], ordinary: list[bytes], threshold: float = 0.7, parts: int = 3) -> Distance:
    """Dictionaries of all texts; the calibration sees each part with dictionaries of the other parts."""
    none = np.r_[-5.0, np.zeros(TOP_WORDS + TOP_RUNS)]
    if not toxic or not ordinary:
        return Distance(b"", b"", none)
    words = [window_words(t) for t in toxic], [window_words(t) for t in ordinary]
    distance = Distance(*_dictionaries(*words), none)
    seen = []
    for i in range(parts) if min(len(toxic), len(ordinary)) >= 2 * parts else ():
        left = [[t for j, t in enumerate(w) if j % parts != i] for w in words]
        seen.append((Distance(*_dictionaries(*left), none), toxic[i::parts], ordinary[i::parts]))
    seen = seen or [(distance, toxic, ordinary)]
    x = np.concatenate([d.measure()([*t, *o]) for d, t, o in seen])
    y = np.concatenate([np.r_[np.ones(len(t)), np.zeros(len(o))] for _, t, o in seen])
    distance.weights = _calibrated(x, y, threshold)
    return distance


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold_held: int = 1, threshold: float = 0.7, sample: int = 2500) -> DataFrame:
    """Toxicity of every whole text: doc_id, held_out, score (0 to 1) and predicted (1 or 0).

    ``labels`` has doc_id and toxic; documents of the fold ``fold_held`` are scored but not learned
    from.  ``sample`` bounds the labelled texts of either kind that the dictionaries are trained on.
    NULL and empty texts have no windows and get the lowest score.  Without labels of both kinds all
    texts count as ordinary.
    """
    texts = labelled_texts(docs, labels, "toxic", ~held_out(docs, folds, fold_held), sample)
    shared = docs.sparkSession.sparkContext.broadcast(train(texts[1], texts[0], threshold))

    def make():
        rate = shared.value.scorer()
        return lambda batch: (rate(batch),)

    return map_texts(docs, {"score": "double"}, make).select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), folds) == fold_held, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
