"""Benchmark passages against a search of every window in every text."""

import re

import numpy as np

from strideflow.llm import decontaminate
from strideflow.llm.fm_index import FMIndex

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def hits(text, items, size):
    text, hit, found = words(text), set(), set()
    for item, body in items:
        body = words(body)
        for at in range(max(1, len(body) - size + 1) if body else 0):
            window = body[at:at + size]
            for k in range(len(text) - len(window) + 1):
                if text[k:k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    found.update([] if item is None else [str(item)])
    return len(text), len(hit), sorted(found)


def test_index_finds_all_places():
    codes = np.random.default_rng(0).integers(0, 4, 400)
    index = FMIndex(codes, 3)
    phrases = np.array([[1, 2, 3], [2, 2, 0], [3, 0, 0], [1, 1, 1]])
    lengths = (phrases > 0).sum(1)
    low, high = index.search(phrases.ravel(), np.arange(4) * 3 + lengths, lengths)
    for phrase, a, b in zip(phrases, low, high):
        phrase = phrase[phrase > 0].tolist()
        want = [k for k in range(len(codes)) if codes[k:k + len(phrase)].tolist() == phrase]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_passages_match_a_plain_search(spark, monkeypatch):
    items = [(1, "a b c d e"), (2, "B, c! d"), (3, "é"), (4, ""), (10, "x x x x"), (None, "nothing here")]
    texts = ["A b-c d e f", "x x x x x x", "b c", "é É", "", None, "a b c d a b c d e", "nothing here"] * 3
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, found long")
    bench = spark.createDataFrame(items + [(5, None)], "item_id long, text string")
    for limit in (1 << 20, 8):  # one pass, several passes
        monkeypatch.setattr(decontaminate, "PASS_BYTES", limit)
        got = decontaminate.scan_passages(docs, bench, ["doc_id", "found"], window_words=4).collect()
        assert {r.row.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in got} == {
            k: hits(t, items, 4) for k, t in enumerate(texts)}


def test_removal_cuts_passages_only(spark):
    docs = spark.createDataFrame([(1, "Ünder a b c over"), (2, "clean"), (3, "a b c"), (4, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    got = {r.doc_id: r.text for r in decontaminate.remove_passages(docs, bench).collect()}
    assert got == {1: "Ünder \n over", 2: "clean", 4: None}
    assert decontaminate.remove_passages(docs, bench.limit(0)).count() == 4


def test_windows_stay_small():
    import resource
    items = [(str(k), " ".join(f"w{(k * 31 + j * j) % 50_000}" for j in range(1000))) for k in range(1500)]
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    phrases = decontaminate.windows(items, 10)
    assert len(phrases.ends) == 1500 * 991 and phrases.lengths.max() == 10
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000  # KB; the text has 9 MB
