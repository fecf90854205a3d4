"""The corpus pipeline on made-up documents with odd texts and clashing column names."""

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: plain ones in two sources, and an empty, a null and a very long text."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [" ".join(f"w{(7 * k + j * j) % 997}" for j in range(30 + k % 40)) for k in range(300)]
    texts += ["", None, "long " * 60_000, texts[5], "mail me@ex.org for " + texts[9] + " more"]
    rows = [(k, t, "en", "ab"[k % 2] if k % 5 else None, len(t or ""), 7, "x", True) for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                "copy int, row string, found boolean").write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k % 6 == 0)) for k in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    bench = [(1, " ".join(texts[8].split()[3:18]))]
    spark.createDataFrame(bench, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_keep_clean_documents_and_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, corpus)
    assert unique.columns == docs.columns and unique.where("doc_id in (5, 303)").count() == 1
    cut = {r.doc_id: r for r in corpus_pipeline.cut_benchmark_passages(spark, docs, corpus).collect()}
    assert len(cut) == docs.count() and len(cut[8].text.split()) == len(docs.where("doc_id = 8").first().text.split()) - 15
    clean = {r.doc_id: r.text for r in corpus_pipeline.redact_personal_data(spark, docs, corpus).collect()}
    assert clean[304].startswith("mail [EMAIL] for") and clean[3] == docs.where("doc_id = 3").first().text


def test_whole_pipeline_takes_odd_documents(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus)
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert sorted(mixed.columns) == sorted(docs.columns)
    rows = mixed.select("doc_id", "copy", "row", "found").collect()
    assert len(rows) > 200 and {r.copy for r in rows} <= {1, 2} and {r.row for r in rows} == {"x"}
