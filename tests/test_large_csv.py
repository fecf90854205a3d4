"""Large CSV files cut anywhere give the rows of a reader that takes each file whole."""

import pytest

from strideflow.sources.csv import read_csv, write_csv
from strideflow.sources.large_csv import read_large_csv


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    for name in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def rows_of(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_texts_with_line_breaks_survive_any_cut(spark, tmp_path, small_parts):
    texts = ["plain", "", None, 'say "so"\nand, more', "\n" * 7, '"', "a\nb\nc" * 60, " x ", "é\r\ny", "\r", '""\n""', "tail\n", "NaN", "\\"]
    rows = [(k, texts[k % len(texts)], k / 3 if k % 5 else float("nan"), texts[(k * 3) % len(texts)]) for k in range(200)]
    table = spark.createDataFrame(rows, "`an id` long, text string, x double, more string")
    write_csv(table.repartition(3), str(tmp_path / "t"))
    cut = read_large_csv(spark, str(tmp_path / "t"), table.schema)
    assert cut.schema == table.schema
    assert rows_of(cut) == rows_of(read_csv(spark, str(tmp_path / "t"), table.schema)) == rows_of(table)
    assert spark.read.text(str(tmp_path / "t")).rdd.getNumPartitions() > 50


def test_carriage_returns_end_lines_too(spark, tmp_path, small_parts):
    body = "".join(f'{k},"two\r\nlines {k}"\r\n\r\n{k},one\r\n' for k in range(60))
    (tmp_path / "t.csv").write_bytes(("id,text\r\n" + body).encode())
    found = [rows_of(read(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "id int, text string").schema))
             for read in (read_large_csv, read_csv)]
    assert found[0] == found[1] and len(found[0]) == 120


@pytest.mark.parametrize("content, message", [("a,c\n1,2\n", "header"), ("a\n1\n", "header"), ("a,b,c\n1,2,3\n", "header"), ('a,b\n1,"x\n', "never closed")])
def test_other_headers_and_open_quotes_fail(spark, tmp_path, content, message):
    (tmp_path / "t.csv").write_text(content)
    with pytest.raises(ValueError, match=message):
        read_large_csv(spark, str(tmp_path / "t.csv"), spark.createDataFrame([], "a int, b string").schema)


def test_empty_files_give_no_rows(spark, tmp_path):
    schema = spark.createDataFrame([], "a int, b string").schema
    (tmp_path / "none.csv").write_text("")
    (tmp_path / "header.csv").write_text("a,b\n")
    assert read_large_csv(spark, str(tmp_path), schema).count() == 0
