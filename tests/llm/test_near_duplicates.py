"""Near-duplicate groups against brute force over all pairs."""

import numpy as np
import pytest
import xxhash

from strideflow.llm import buckets, embedding_dedup, simhash_dedup
from strideflow.operators.groups import components


def smallest_reachable(ids, links):
    """Smallest id in the component of each position."""
    label = list(range(len(ids)))
    for _ in ids:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    groups = {}
    for k, i in enumerate(ids):
        if i is not None:
            groups[label[k]] = min(groups.get(label[k], i), i)
    return [groups.get(label[k]) for k in range(len(ids))]


def simhash(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    parts = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    base = [" ".join(f"w{x}" for x in draw.integers(0, 50, 300)) for _ in range(5)]
    texts = [None, "", "  ", "One word", "one WORD", "é" * 50] + [t + f" end{k}" for t in base for k in range(12)]
    rows = [(k if k != 7 else None, t, "clash") for k, t in enumerate(texts)] + [(9, texts[9], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = simhash_dedup.near_duplicates(docs).collect()
    prints = [simhash(r[1]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = zip([r[0] for r in rows], prints, smallest_reachable([r[0] for r in rows], links))
    assert sorted(map(repr, want)) == sorted(
        repr((r.doc_id, r.fingerprint % 2**64, r.component_id)) for r in got)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id = 0").count() == 1


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    draw = np.random.default_rng(6)
    a, b, c, d = (" ".join(f"w{x}" for x in draw.integers(0, 500, 200)) for _ in range(4))
    rows = [(1, a), (1, b), (2, b), (2, b), (None, c), (None, c), (None, a), (3, d), (3, d)]
    kept = simhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(repr, map(tuple, kept))) == sorted(map(repr, [(1, a), (1, b), (None, c), (3, d)]))


def test_full_buckets_are_split_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", 4)
    prints = spark.createDataFrame([(1 << k,) for k in range(40)] + [(-1,)], "fingerprint long")
    groups = components(simhash_dedup.links(prints, 4)).collect()
    assert {r["component"] for r in groups} == {1} and len(groups) == 39


@pytest.mark.parametrize("block_rows", [4, 4096])
def test_embedding_links_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((6, 16))
    rows = [(k, (centres[k % 6] + draw.standard_normal(16) * 0.12).tolist(), k % 3 or None) for k in range(90)]
    rows += [(100, rows[1][1], 1), (101, [0.0] * 16, 1), (102, None, 1), (103, [float("nan")] * 16, 1),
             (104, [1.0, None], 1), (105, [], 1), (None, rows[1][1], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def near(a, b):
        if a[2] is None or a[2] != b[2] or min(len(a[1] or []), len(b[1] or [])) < 16:
            return False
        x, y = np.array(a[1]), np.array(b[1])
        return bool(x.any() and y.any() and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98)

    links = [(i, j) for i in range(len(rows)) for j in range(i) if near(rows[i], rows[j])]
    assert len(links) > 50
    count = np.bincount(np.array(links).ravel(), minlength=len(rows)).tolist()
    first = smallest_reachable([r[0] for r in rows], links)
    want = [(r[0], n, f, r[0] == f) for r, n, f in zip(rows, count, first)]
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in embedding_dedup.near_duplicates(vectors).collect())


def test_empty_tables_give_no_rows(spark):
    assert simhash_dedup.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert embedding_dedup.near_duplicates(none).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).selectExpr("id as a", "id - 1 as b")
    found = components(chain).collect()
    assert len(found) == 199 and {r["component"] for r in found} == {0}
