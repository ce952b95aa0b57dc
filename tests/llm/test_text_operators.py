"""The corpus operators against plain versions of what they compute, over small made-up documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from conformer.llm import bpe, exact_dedup, language_model, packing, quality_model, quality_rules, simhash, token_counts, toxicity

TOKENIZERS = Path(os.environ["TOKENIZER_DIR"])
ALPHABET = " \n\tabst!.,1é ßle<|>reD 你好🎉▁'"
#: Invented texts: NULL, empty, blank, repeated, one very long, and random signs.
TEXTS = [None, "", "  \n", "same text here", "same text here", "don't  stop!\n\nNow", "a<|endoftext|> b", "word " * 30_000]


@pytest.fixture(scope="module")
def rows():
    r = random.Random(5)
    made = ["".join(r.choice(ALPHABET) for _ in range(r.randint(1, 60))) for _ in range(60)]
    return [(i, t) for i, t in enumerate(TEXTS + made)] + [(3, "same text here"), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names the operators use themselves."""
    wide = [(i, t, 1.5, True, "x", 7) for i, t in rows]
    return spark.createDataFrame(
        wide, "doc_id long, text string, score double, kept boolean, content_hash string, fingerprint long"
    )


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, None if i == 5 else i % 3 // 2) for i in range(60)], "doc_id long, quality int, toxic int")


def by_text(rows, value):
    return Counter((i, *value(t or "")) for i, t in rows)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_equals_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = TOKENIZERS / "byte_bpe_50k.json"
    library = Tokenizer.from_file(str(path))

    def expected(text):
        ids = library.encode(text, add_special_tokens=False).ids
        return len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False))

    got = bpe.encode_decode(docs, path.read_text())
    assert Counter(map(tuple, got.collect())) == by_text(rows, expected)


def test_token_counts_of_all_prefixes(docs, rows):
    from sentencepiece import SentencePieceProcessor

    model = (TOKENIZERS / "piece_bpe_32k.model").read_bytes()
    library, counter = SentencePieceProcessor(model_proto=model), token_counts.prefix_counter(model)
    for _, text in rows:
        if text and len(text) < 100:
            counts = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
            assert counter.prefixes(text) == counts
            for budget in (0, 1, 5):
                assert counter.fitting(text, budget) == max(i for i, n in enumerate(counts) if n <= budget)
    got = token_counts.count_tokens(docs, model, limit=50).select("doc_id", "n_bytes", "n_tokens", "over_limit")
    assert Counter(map(tuple, got.collect())) == by_text(
        rows, lambda t: (len(t.encode()), len(library.encode(t)), len(library.encode(t)) > 50)
    )


def best_fit(lengths, capacity):
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - n)
    return sorted(rooms)


def test_packing_is_best_fit_decreasing_without_gaps(docs, rows):
    from tokenizers import Tokenizer

    path, capacity = TOKENIZERS / "word_bpe_49k.json", 16
    library = Tokenizer.from_file(str(path))
    pieces = packing.pack(docs, path.read_text(), capacity).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    assert sorted(capacity - sum(n for _, n in s) for s in sequences.values()) == best_fit([p["length"] for p in pieces], capacity)
    expected = Counter()
    for i, text in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for k, at in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[at : at + capacity], "<u4")
            expected[i, k, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((p["doc_id"], p["piece"], p["start"], p["length"], p["ids_crc32"]) for p in pieces) == expected


def test_exact_groups(docs, rows):
    got = exact_dedup.exact_groups(docs, keep="largest").collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(text or "", []).append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep, sha(text)) for i in ids)
    assert Counter(map(tuple, got)) == expected
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(t or "" for (t,) in left.select("text").collect()) == sorted(groups)


def test_deduplication_keeps_texts_whose_ids_are_missing_or_repeat(spark):
    rows = [(None, "a copied text"), (1, "a copied text"), (None, "A COPIED text"), (None, "nothing like it"), (None, "another one"), (2, "first of two"), (2, "second, unlike")]
    left = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, left.collect())) == Counter(rows[1:])
    left = corpus_pipeline.near_dedup_stage(spark, left, "")
    assert Counter(map(tuple, left.collect())) == Counter([rows[1], *rows[3:]])


def components(ids, prints, distance):
    root = dict.fromkeys(range(len(ids)))
    for i in root:
        root[i] = i
    for i in range(len(ids)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= distance and root[i] != root[j]:
                old, new = root[i], root[j]
                root = {k: new if r == old else r for k, r in root.items()}
    return {ids[i]: min(ids[j] for j in root if root[j] == root[i]) for i in root}


@pytest.mark.parametrize("distance,crowd", [(4, 64), (4, 2), (3, 0)])
def test_near_groups_equal_all_pairs(spark, monkeypatch, distance, crowd):
    r, prints = random.Random(3), []
    centres = [r.getrandbits(63) for _ in range(6)]
    for _ in range(120):
        prints.append(r.choice(centres) ^ sum(1 << b for b in r.sample(range(63), r.randint(0, 6))))
    ids = r.sample(range(1000), len(prints))
    table = spark.createDataFrame(list(zip(ids, prints)), "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: docs)
    got = simhash.near_groups(table, max_distance=distance, crowd=crowd).collect()
    assert {x["doc_id"]: x["component_id"] for x in got} == components(ids, prints, distance)


def test_fingerprints(docs, rows):
    from xxhash import xxh64_intdigest

    def expected(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    got = simhash.near_groups(docs).collect()
    assert Counter((x["doc_id"], x["fingerprint"]) for x in got) == by_text(rows, lambda t: (f"{expected(t):016x}",))


def test_rule_ledger(docs, rows):
    text = "one two three four five six seven eight nine\n" * 3 + "Last ## line\n"
    words = text.split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality_rules.measure(text.encode())[:5] == (30, sum(map(len, words)), 2, 2, len(covered))
    ledger = quality_rules.ledger(docs)
    assert ledger.count() == len(rows)
    for row in ledger.collect():
        assert row["failed"] == sum(quality_rules.bit(r) for r, fails in quality_rules.RULES.items() if fails(row))
    alone = {r["rule"]: r["n_failed_alone"] for r in quality_rules.ablation(ledger).collect()}
    assert alone["few_words"] == ledger.filter(f"failed = {quality_rules.bit('few_words')}").count()
    kept = quality_rules.kept_documents(docs)
    assert kept.columns == docs.columns and kept.count() == ledger.filter(quality_rules.passes("v2")).count()


@pytest.mark.parametrize("common", [200_000, 3])
def test_text_probabilities(docs, rows, common):
    got = language_model.score_texts(docs, common=common).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 5 == 1
    split = [(i, [*(t or "").encode().lower().split(), b""]) for i, t in rows]
    counts = Counter(w for i, t in split if not held(i) for w in t)
    n, v = counts.total(), len(counts)
    expected = sorted(
        (str(i), held(i), len(t), sum(w in counts for w in t), n, round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), 4))
        for i, t in split
    )
    assert sorted((str(r[0]), *r[1:5], round(r["base_score"], 4)) for r in got) == expected
    assert all(r["score"] < 0 for r in got)


def plain_log10(vocabulary, model, before, row):
    """Log10 probability of a vocabulary row after the rows ``before``, nearest first, by its definition."""
    hidden = sum(model.context[i][r].astype(float) for i, r in enumerate(before))
    softmax = lambda scores: np.exp(scores) / np.exp(scores).sum()
    found = math.log10(softmax(model.output @ hidden + model.bias)[vocabulary.classes()[row]])
    for low, high in zip(vocabulary.starts, vocabulary.starts[1:]):
        if low <= row < high:
            found += math.log10(softmax(model.words[low:high] @ hidden + model.word_bias[low:high])[row - low])
    return found


def test_model_scores_equal_a_plain_calculation(spark, monkeypatch):
    r, models = random.Random(8), []
    known = [f"w{i}" for i in range(90)]  # words made up for the test
    texts = [" ".join(r.choices(known, [1 / (i + 1) for i in range(90)], k=r.randint(0, 50))) + f" rare{i % 40}" for i in range(300)]
    texts += [None, " ".join(r.choices(known, k=3000))]
    refined = language_model._refined
    monkeypatch.setattr(language_model, "_refined", lambda train, v, start: models.append((v, refined(train, v, start))) or models[0][1])
    monkeypatch.setattr(language_model.Vocabulary.of.__func__, "__defaults__", (5,))
    got = {x["doc_id"]: x["score"] for x in language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    (vocabulary, model), split = models[0], [[*(t or "").encode().split(), b""] for t in texts]
    assert len(vocabulary.starts) > 3 and len(vocabulary.rows) > 20
    counts = Counter(w for i, t in enumerate(split) for w in t if zlib.crc32(str(i).encode()) % 5 != 1)
    rest = [[n for w, n in counts.items() if w not in vocabulary.rows and vocabulary.group(w) == g] for g in range(len(vocabulary.starts) - 1)]
    row = lambda w: vocabulary.rows.get(w, int(vocabulary.starts[vocabulary.group(w)]))
    for i in (*range(0, 300, 7), 300, 301):
        total, before = 0.0, [len(vocabulary.counts)] * len(model.context)
        for w in split[i]:
            total += plain_log10(vocabulary, model, before, row(w))
            if w not in vocabulary.rows:
                held = rest[vocabulary.group(w)]
                total += math.log10((counts[w] + 0.5) / (sum(held) + 0.5 * (len(held) + 1)))
            before = [row(w), *before[:-1]]
        assert got[i] == pytest.approx(total, rel=1e-4)
    after = [3, 0, 7]
    assert sum(10 ** plain_log10(vocabulary, model, after, k) for k in range(len(vocabulary.counts))) == pytest.approx(1)


def test_blocks_keep_long_texts_apart():
    texts = [b"a " * n for n in (5, 60, 200, 3, 3)]
    assert [[len(t) for t in block] for block in language_model.blocks(texts, most=100)] == [[6, 61], [201], [4, 4]]


def test_words_are_split_and_grouped_as_one_by_one():
    r = random.Random(3)
    texts = [b"", b" ", b"a", b" A\x0b\x0cB\x1c c\xc3\x84\x85 \xff\n", b"\t\t", b"x  y\r\n", b"\x00 z\x00"]
    assert language_model.tokens(pa.array(texts, pa.binary())).to_pylist() == [[*t.lower().split(), b""] for t in texts]
    # Words made up for the test: many share their last eight bytes, some hold zero bytes.
    words = list({bytes(r.choices(b"\x00ab", k=r.randint(1, 4))) + r.choice([b"", b"\x00", b"abababab"]) for _ in range(400)})
    vocabulary = language_model.Vocabulary.of({w: 1 for w in words[::2]}, 9, single=5)
    rows, others = vocabulary.lookup()(pa.array(words, pa.binary()))
    shared = lambda w: vocabulary.starts[vocabulary.group(w)]
    assert rows.tolist() == [vocabulary.rows.get(w, shared(w)) for w in words]
    assert [words[i] for i in others] == [w for w in words if w not in vocabulary.rows]


def test_toxicity_on_held_out_texts():
    r = random.Random(1)
    plain = ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 9))) for _ in range(300)]
    rude = ["wretched", "despicable", "loathsome", "vile"]  # stand-ins made up for the test

    def text(toxic):
        words = [r.choice(plain) for _ in range(60)]
        return " ".join(words + [r.choice(rude)] * toxic).encode()

    model = toxicity.train([text(1) for _ in range(60)], [text(0) for _ in range(200)])
    rate = model.scorer()
    assert (rate([text(1) for _ in range(50)]) >= 0.7).mean() > 0.9
    assert (rate([text(0) for _ in range(50)]) >= 0.7).mean() < 0.1


def test_toxic_phrases_and_quoted_insults():
    r = random.Random(2)
    plain = ["".join(r.choice("abcdefghij") for _ in range(r.randint(3, 9))) for _ in range(300)]
    phrases = [" ".join(plain[i : i + 3]) for i in range(0, 12, 3)]  # stand-ins made up for the test
    rude = ["wretched", "despicable", "loathsome", "vile"]  # stand-ins made up for the test

    def text(*inserted):
        words = [r.choice(plain) for _ in range(60)]
        return " ".join([*words[:30], *inserted, *words[30:]]).encode()

    for insults, quoting in ((phrases, []), (rude, [text(w) for w in rude])):
        toxic = lambda n: [text(r.choice(insults)) for _ in range(n)]
        ordinary = lambda n: [text() for _ in range(n)]
        rate = toxicity.train(toxic(100), ordinary(200) + quoting).scorer()
        assert (rate(toxic(100)) >= 0.7).mean() > 0.9
        assert (rate(ordinary(100)) >= 0.7).mean() < 0.1


def test_trees_learn_a_rule():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 12))
    y = ((x[:, 2] > 0.3) ^ (x[:, 5] > 0)).astype(float)
    model = quality_model.train(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_classifiers_give_one_row_per_document(docs, rows, labels):
    for scored in (toxicity.score_toxicity(docs, labels), quality_model.score_quality(docs, labels)):
        assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
        got = scored.collect()
        assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)


def test_empty_tables(docs, labels):
    none = docs.filter("false")
    config = (TOKENIZERS / "word_bpe_49k.json").read_text()
    for made in (
        packing.pack(none, config),
        exact_dedup.exact_groups(none),
        simhash.near_groups(none),
        quality_rules.ledger(none),
        language_model.score_texts(none),
        toxicity.score_toxicity(none, labels),
        quality_model.score_quality(none, labels.filter("false")),
    ):
        assert made.count() == 0
