"""Toxicity, quality and language models on made-up texts: held-out accuracy and exact counts."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from strideflow.llm import crf, language_model, quality, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; rude ones hold an invented insult, poor ones are full of symbols."""
    draw = np.random.default_rng(3)
    syllables = ["ka", "lo", "mi", "ne", "ru", "ta", "vo", "zi"]
    word = lambda: "".join(draw.choice(syllables, draw.integers(1, 4)))
    rows = []
    for k in range(600):
        text = [word() for _ in range(draw.integers(5, 80))]
        rude, poor = k % 4 == 0, k % 3 == 0
        if rude:
            for _ in range(3):
                text.insert(draw.integers(0, len(text)), "grumbo" + draw.choice(syllables))
        rows.append((k, " ".join(w + "###" * poor for w in text), int(rude), int(not poor)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


def odd_texts(spark):
    return spark.createDataFrame([(1, None), (2, ""), (3, "\n \t"), (None, "x" * 100_000), (4, "né " * 50_000)],
                                 "doc_id long, text string")


def test_toxicity_on_held_out_texts(spark, labelled):
    docs = labelled.select("doc_id", "text")
    model = toxicity.train(docs, labelled, learn=labelled["doc_id"] % 5 != 0)
    got = toxicity.score(labelled, model, ["doc_id", "toxic", "text"]).where("row.doc_id % 5 = 0").collect()
    assert np.mean([(r.found.score >= 0.5) == bool(r.row.toxic) for r in got]) > 0.97
    for r in got:
        spans = [r.row.text[a:b] for a, b in zip(r.found.spans[::2], r.found.spans[1::2])]
        assert all(s.startswith("grumbo") for s in spans) and bool(spans) == bool(r.row.toxic)
    odd = toxicity.score(odd_texts(spark), model, ["doc_id"]).collect()
    assert len(odd) == 5 and all(r.found.score < 0.5 for r in odd)


def test_words_that_clean_texts_hold_too_weigh_less():
    # made-up texts: 100 rude and 30 of 400 clean ones hold the same invented word
    draw = np.random.default_rng(7)
    texts = [" ".join(f"w{x}" for x in draw.integers(0, 300, 40)) + " grumbo" * (k < 130) + f" w{k % 290}" for k in range(500)]
    texts = pa.array(texts)
    model = toxicity.fit(texts, (np.arange(500) < 100).astype(np.int64))
    split = toxicity.split_words(texts, toxicity.ALPHANUMERIC)
    p = toxicity._expected(model, split)[1][np.array(split.words.to_pylist()) == b"grumbo"]
    assert len(p) == 130 and abs(p.mean() - 100 / 130) < 0.08
    # however long a text without the word is, its faint probabilities don't make it a rude one
    long = " ".join(f"w{x}" for x in draw.integers(0, 300, 300_000))
    assert toxicity.find_toxic(pa.array([long, long + " grumbo" * 2000]), model)[0].round().tolist() == [0, 1]


def test_toxicity_without_toxic_examples(spark, labelled):
    model = toxicity.train(labelled.select("doc_id", "text"), labelled.where("toxic = 0"))
    assert toxicity.score(labelled, model, ["doc_id"]).where("found.score >= 0.5").count() == 0


def test_marginals_match_all_labellings():
    draw = np.random.default_rng(4)
    scores, change = draw.normal(size=6), np.exp(draw.normal(size=(2, 2)))
    first = np.array([True, False, False, True, False, False])
    total, marked = 0.0, np.zeros(6)
    for labels in product((0, 1), repeat=6):
        weight = math.exp(sum(s for s, y in zip(scores, labels) if y))
        weight *= math.prod(change[labels[t - 1], labels[t]] for t in range(6) if not first[t])
        total += weight
        marked += weight * np.array(labels)
    assert np.allclose(crf.marginals(scores, first, change), marked / total)


def test_quality_on_held_out_texts(spark, labelled):
    forest = quality.train(labelled.select("doc_id", "text"), labelled, learn=labelled["doc_id"] % 4 != 1)
    got = quality.score(labelled, forest, ["doc_id", "quality"]).where("row.doc_id % 4 = 1").collect()
    assert np.mean([(r.found.score >= 0.5) == bool(r.row.quality) for r in got]) > 0.97
    odd = quality.score(odd_texts(spark), forest, ["doc_id"]).collect()
    assert len(odd) == 5 and all(0 <= r.found.score <= 1 for r in odd)
    one_class = quality.train(labelled.select("doc_id", "text"), labelled.where("quality = 1"))
    assert quality.score(labelled, one_class, ["doc_id"]).where("found.score < 0.5").count() == 0


def test_forward_recursion_sums_over_all_paths():
    draw = np.random.default_rng(5)
    normal = lambda x: x / x.sum(-1, keepdims=True)
    model = language_model.Model(pa.array([], pa.binary()), np.zeros(0), normal(draw.random(2)),
                                 normal(draw.random((2, 2))), normal(draw.random((2, 3))).T)
    tokens = [0, 2, 1, 1, 0]
    total = sum(model.start[p[0]] * model.emit[tokens[0], p[0]]
                * math.prod(model.change[a, b] * model.emit[t, b] for a, b, t in zip(p, p[1:], tokens[1:]))
                for p in product((0, 1), repeat=5))
    table, first = language_model._columns(np.array(tokens), np.array([0]), 0)
    scale = language_model.forward(model, table, first)[1].T.ravel()[:5]
    assert math.isclose(np.log(scale).sum(), math.log(total))


def test_expected_counts_sum_over_all_paths():
    draw = np.random.default_rng(8)
    normal = lambda x: x / x.sum(-1, keepdims=True)
    model = language_model.Model(pa.array([], pa.binary()), np.zeros(0), normal(draw.random(2)),
                                 normal(draw.random((2, 2))), normal(draw.random((2, 3))).T)
    texts = [[0, 2, 1, 2], [1, 2], [2]]
    want = np.zeros((6, 2))
    for text in texts:
        weights = {p: model.start[p[0]] * model.emit[text[0], p[0]]
                   * math.prod(model.change[a, b] * model.emit[t, b] for a, b, t in zip(p, p[1:], text[1:]))
                   for p in product((0, 1), repeat=len(text))}
        for p, weight in weights.items():
            share = weight / sum(weights.values())
            want[0, p[0]] += share
            for a, b in zip(p, p[1:]):
                want[1 + a, b] += share
            for state, token in zip(p, text):
                want[3 + token, state] += share
    got = np.zeros((6, 2))
    language_model.add_expected_counts(got, model, np.concatenate(texts), np.array([0, 4, 6]))
    assert np.allclose(got, want)


def test_counts_do_not_depend_on_blocks_and_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(k, f"w{k % 7} w{k % 11} w{k % 3} end") for k in range(400)], "doc_id long, text string")
    counts = language_model.count_words(docs, "text")
    one = language_model.train(docs.coalesce(1), counts)
    monkeypatch.setattr(language_model, "PART_ROWS", 4)
    many = language_model.train(docs.repartition(6), counts)
    assert np.allclose(one.emit, many.emit, rtol=1e-4) and np.allclose(one.change, many.change, rtol=1e-4)


def test_no_training_text_makes_nothing_known(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "")], "doc_id long, text string")
    counts = language_model.count_words(docs.limit(0), "text")
    model = language_model.train(docs.limit(0), counts)
    got = language_model.score(docs, counts, model, language_model.totals(counts, 0, model)).collect()
    assert [r.n_known for r in got] == [0, 0] and all(math.isfinite(r.score) for r in got)


def test_language_model_scores(spark):
    texts = ["The cat sat", "the dog sat down", None, "", "zebra"] + ["the cat ran"] * 20
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    corpus = docs.where("doc_id != 4")
    counts = language_model.count_words(corpus, "text")
    model = language_model.train(corpus, counts, frequent=3)
    totals = language_model.totals(counts, corpus.count(), model)
    got = {r.doc_id: r for r in language_model.score(docs, counts, model, totals).collect()}
    assert len(got) == 25 and totals.tokens == 67 + 24 and totals.distinct == 7
    share = lambda c: math.log10((c + 0.1) / (91 + 0.1 * 8))
    assert math.isclose(got[0].base_score, share(22) + share(21) + share(2) + share(24))
    assert got[4].n_known == 1 and math.isclose(got[4].base_score, share(0) + share(24))
    assert got[2].n_tokens == 1 and math.isclose(got[2].score, got[3].score)
    assert got[5].score > got[0].score > got[4].score - 5


def test_every_repeated_word_has_its_own_emissions(spark):
    words = [f"w{k:05d}" for k in range(24_000)]  # all of one shape
    texts = [" ".join(words[k::8]) for k in range(8)] * 5 + ["once"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = language_model.train(docs, language_model.count_words(docs, "text"), rounds=1)
    assert sorted(model.frequent.to_pylist()) == [w.encode() for w in words]
    assert len(np.unique(model.emit[:len(words)].round(12), axis=0)) > 20_000
