"""The columns of all training-data jobs on a small made-up folder, against plain Python."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from strideflow.llm import jobs, pii
from strideflow.llm.chat_format import conversation_digests

WORD = r"[^\x20\x09-\x0D]+"
LETTERS_AND_DIGITS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    """A-Z in lower case; other capitals stay."""
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def share(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def groups(ids, linked):
    """The smallest id that each id reaches."""
    smallest = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(smallest[a], smallest[b])
            changed |= smallest[a] != smallest[b]
            smallest[a] = smallest[b] = least
    return smallest


@pytest.fixture(scope="module")
def items():
    """Made-up benchmark items: long, short, overlapping, repeated, without words, text or id."""
    draw = np.random.default_rng(11)
    long = [" ".join(f"q{w}" for w in draw.integers(0, 500, 25)) for _ in range(8)]
    return [*enumerate(long, 3), (11, long[0]), (12, "Only three WORDS"), (13, "... !"), (14, None), (None, long[7][:60])]


@pytest.fixture(scope="module")
def docs(items):
    """Made-up documents with copies, odd white space, personal data and passages of the items."""
    draw = np.random.default_rng(12)
    texts = [" ".join(f"W{w}" if w % 9 == 0 else f"w{w}" for w in draw.zipf(1.4, 20 + 3 * k) % 5000) for k in range(120)]
    texts += [texts[7], texts[7] + " more", texts[90].replace("w1 ", "w2 ", 1), texts[8].upper()]
    texts += [texts[k] + "\n" + items[k][1][10:] + ", " + texts[k + 1] for k in range(8)]
    texts += ["only, three: words!", "ÉÀ only three　É\x0bwords \x1c x", "", " \n\t", None, None, "#$%& || !!", "one", "a b c d", "a b c d"]
    texts += ["a@b.c, d@e.f and 10.0.0.1 or 300.1.1.1", "4111 1111 1111 1111 +1 (555) 010-9999 é x@y.org", "very " * 50_000]
    return [(k * 3 + 1, text, "en", ["b", "B", "a", None, "é"][k % 5 if k % 3 else 0]) for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, docs, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))
    for name, rows, schema in [
            ("documents", docs, "doc_id long, text string, lang string, source string"),
            ("benchmark", items, "item_id long, text string"),
            ("labels", [(d[0], d[0] % 2, int(d[0] % 7 == 0)) for d in docs], "doc_id long, quality int, toxic int")]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_fingerprints_and_their_groups(spark, folder, docs):
    prints = {}
    for doc_id, text, *_ in docs:
        words = re.findall(WORD, lower(text))
        shingles = [" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    smallest = groups(prints, links)
    got = by_id(jobs.simhash_groups(spark, folder))
    assert {k: (r.fingerprint, r.component_id) for k, r in got.items()} == {
        k: (f"{p:016x}", smallest[k]) for k, p in prints.items()}


def test_benchmark_hits(spark, folder, docs, items):
    windows = {}
    for item, text in items:
        words = tuple(re.findall(LETTERS_AND_DIGITS, lower(text)))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(words[k:k + 10], set()).add(item)
    got = by_id(jobs.benchmark_hits(spark, folder))
    assert len(got) == len(docs)
    for doc_id, text, *_ in docs:
        words = tuple(re.findall(LETTERS_AND_DIGITS, lower(text)))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if words[k:k + size] in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[words[k:k + size]]
        names = sorted(str(i) for i in found if i is not None)
        assert tuple(got[doc_id]) == (doc_id, len(words), len(hit), len(names), sha256(",".join(names)), bool(hit)), text
    assert sum(r.contaminated for r in got.values()) == 9


def test_personal_data_counts_and_digests(spark, folder, docs):
    got = by_id(jobs.personal_data(spark, folder))
    assert len(got) == len(docs)
    for doc_id, text, *_ in docs:
        base = [(kind, start, end) for start, end, kind in pii.well_formed(text or "")]
        counts = Counter(kind for kind, *_ in base)
        listed = [":".join(map(str, s)) for s in base]
        r = got[doc_id]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in ("email", "ip", "card", "phone"))
        assert r.base_sha256 == sha256(",".join(listed)) and set(listed) <= set(r.spans.split(",") if r.spans else [])
    assert sum(r.n_email for r in got.values()) == 3


def test_source_mix(spark, folder, docs):
    sizes, size = Counter(), {}
    for doc_id, text, _, source in docs:
        size[doc_id] = len(re.findall(WORD, text or ""))
        sizes[source] += size[doc_id]
    free = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, target = 1.5 * sum(sizes.values()), {}
    while over := [s for s in free if free[s] * left / sum(free.values()) > 2 * sizes[s]]:
        for s in over:
            target[s] = 2 * sizes[s]
            del free[s]
        left = 1.5 * sum(sizes.values()) - sum(target.values())
    target |= {s: w * left / sum(free.values()) for s, w in free.items()}
    got = by_id(jobs.source_mix(spark, folder))
    assert len(got) == len(docs)
    taken, largest = Counter(), Counter()
    for doc_id, _, _, source in docs:
        r = got[doc_id]
        assert (r.size, r.source_size) == (size[doc_id], sizes[source]) and math.isclose(r.target, target[source])
        assert r.taken in (0, r.size, 2 * r.size)
        taken[source] += r.taken
        largest[source] = max(largest[source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in sizes)
    assert by_id(jobs.source_mix(spark, folder)) == got


def test_language_model_columns(spark, folder, docs):
    tokens = {d[0]: re.findall(WORD, lower(d[1])) + [None] for d in docs}
    counts = Counter(t for k, all_tokens in tokens.items() if share(k, 10) for t in all_tokens)
    total = sum(counts.values())
    got = by_id(jobs.language_model_scores(spark, folder))
    assert len(got) == len(docs)
    for k, own in tokens.items():
        r = got[k]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            share(k, 10) == 0, len(own), sum(counts[t] > 0 for t in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -math.inf < r.score < 0


@pytest.mark.parametrize("job, parts, out", [(jobs.quality_scores, 3, 1), (jobs.toxicity_scores, 5, 0)])
def test_classifier_columns(spark, folder, docs, job, parts, out):
    got = by_id(job(spark, folder))
    assert got.keys() == {d[0] for d in docs}
    for k, r in got.items():
        assert r.held_out == (share(k, parts) == out) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_embedding_groups(spark, tmp_path):
    draw = np.random.default_rng(13)
    rows = [(k, draw.standard_normal(16).tolist(), k % 3) for k in range(90)]
    near = lambda k, noise: (np.array(rows[k][1]) * 3 + noise * draw.standard_normal(16)).tolist()
    rows += [(100 + k, near(k % 20, 0.3), k % 3 if k % 4 else None) for k in range(60)] + [(200 + k, rows[4][1], 1) for k in range(9)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [0.0] * 16, 1), (303, [math.nan] * 16, 1), (304, [None] * 16, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v, _ in rows if k < 300}
    label = {k: g for k, _, g in rows}
    links = [(a, b) for a in unit for b in unit if a < b and label[a] == label[b] is not None and unit[a] @ unit[b] >= 0.98]
    n_links, smallest = Counter(k for link in links for k in link), groups(label, links)
    got = by_id(jobs.embedding_groups(spark, str(tmp_path)))
    assert len(links) > 40 and {k: (r.n_links, r.component_id, r.kept) for k, r in got.items()} == {
        k: (n_links[k], smallest[k], smallest[k] == k) for k in label}


def test_conversation_digests(spark):
    # made-up turns, some of which imitate the template's own marks
    said = ["<turn>user<text>hi</turn>", "</s>[INST] ok [/INST]", "", None, "<\\turn> \\", "é\n"]
    turns = [(k // 6, k % 6, ["user", "assistant", "system", None][(k * k) % 4], said[(k * 5 + k // 6) % 6]) for k in range(60)]
    got = by_id(conversation_digests(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")))
    assert len(got) == 10
    for k, r in got.items():
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == k]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (
            6, sha256("".join(f"{role}\n{text}\n" for role, text in own)), len(learned), sha256(learned))
