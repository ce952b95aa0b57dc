"""Periodic runs of words in texts: passages that repeat one stretch of words again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are identical), at
least six words and four periods long, that no neighbouring word extends.  Words are read in order.
Every word looks up where it stood before with the same four words in front; each such distance (lag)
opens a diagonal, whose match length grows with every further word equal to the one a lag before.
When a diagonal ends with sufficient length, it is a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from conformer.llm.text import map_texts

#: Every run matches at least this many words in a row at its period.
CONTEXT = 5


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period.

    A diagonal is opened only where its context first matches, if the word that would complete a run
    matches too, and if no shorter period spans the run: each run then has its smallest period.
    """
    n = len(words)
    contexts = list(zip(*(words[i:] for i in range(CONTEXT))))
    if len(set(contexts)) == len(contexts):
        return []
    # Positions of each context's last word, kept apart by the word in front of the context.
    places: dict[tuple, dict[bytes | None, list[int]]] = {}
    active: dict[int, int] = {}
    runs = []
    for first, context in enumerate(contexts):
        i = first + CONTEXT - 1
        for lag in [d for d in active if words[i] != words[i - d]]:
            start = active.pop(lag)
            if i - start >= max(6, 4 * lag):
                runs.append((start, i - start, lag))
        before = words[first - 1] if first else None
        seen = places.setdefault(context, {})
        for word, ends in seen.items():
            if word == before and word is not None:
                continue
            for at in reversed(ends):
                lag = i - at
                last = first + max(CONTEXT, 3 * lag) - 1
                if last >= n:
                    break
                if words[last] == words[last - lag] and not _spanned(words, active, first, lag):
                    active[lag] = first - lag
        seen.setdefault(before, []).append(i)
    runs += [(start, n - start, lag) for lag, start in active.items() if n - start >= max(6, 4 * lag)]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _spanned(words: list[bytes], active: dict[int, int], first: int, lag: int) -> bool:
    """Whether a shorter period that divides ``lag`` holds for a whole lag and one period more."""
    read = first + CONTEXT
    return any(
        lag % d == 0 and start <= first - lag and words[read - d : first] == words[read : first + d]
        for d, start in active.items()
        if d < lag
    )


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words left when of every run only its first period stays."""
    drop = bytearray(len(words))
    for start, length, period in runs:
        drop[start + period : start + length] = b"\1" * (length - period)
    return [w for w, dropped in zip(words, drop) if not dropped]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs and its text without their repetitions.

    Returns doc_id, n_runs, runs (lines of ``start,length,period``, words counted from 0), collapsed
    (the words left, joined by spaces) and, of the run that repeats most often, start, length and
    period; earlier and shorter runs win ties.  Texts without runs have NULL there.  NULL and empty
    texts have no words.
    """
    fields = {"n_runs": "bigint", "runs": "string", "collapsed": "string", "start": "bigint", "length": "bigint", "period": "bigint"}

    def rate(text: bytes):
        words = text.split()
        runs = find_runs(words)
        best = (None, None, None)
        for run in runs:
            if best[0] is None or run[1] * best[2] > best[1] * run[2]:
                best = run
        lines = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
        return len(runs), lines, b" ".join(collapse(words, runs)).decode(), *best

    return map_texts(docs, fields, lambda: lambda texts: list(zip(*map(rate, texts))) or [()] * 6)
