"""Usability rules and profiles of labelled tables, before any model sees them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideflow.functions.logic import all_of, any_of
from strideflow.functions.names import quoted
from strideflow.operators.sketches import sketched_quantiles
from strideflow.sources.tables import NARROW_FEATURES


def any_null(features: list[str]) -> Column:
    return any_of([F.col(c).isNull() for c in features])


def any_nan(features: list[str]) -> Column:
    return any_of([F.isnan(F.col(c)) for c in features])


def features_present(features: list[str]) -> Column:
    """Every feature non-null and not NaN (what the feature assembler accepts)."""
    return all_of([F.col(c).isNotNull() & ~F.isnan(F.col(c)) for c in features])


def usable_window(features: list[str] = NARROW_FEATURES, label: str = "activity") -> Column:
    """A narrow window the binary model can use: features present, label 0 or 1 (never null)."""
    return F.coalesce(features_present(features) & F.col(label).isin(0, 1), F.lit(False))


def features_present_sql(features: list[str]) -> str:
    """SQL: every feature non-null and not NaN, as one expression for any number of columns."""
    gaps = ", ".join(f"({quoted(c)} IS NULL OR isnan({quoted(c)}))" for c in features)
    return f"NOT array_contains(array({gaps}), true)"


def usable_sample(features: list[str], label: str = "activity") -> Column:
    """A wide sample the multiclass model can use: features present, label non-null.

    Built as SQL text: hundreds of per-column conditions cost one call to the JVM.
    """
    return F.coalesce(F.expr(features_present_sql(features)) & F.col(label).isNotNull(), F.lit(False))


def window_reason(features: list[str] = NARROW_FEATURES, label: str = "activity") -> Column:
    """First reason a window is unusable, or null when it is usable."""
    lab = F.col(label)
    return (F.when(lab.isNull(), F.lit("missing_label"))
            .when(~lab.isin(0, 1), F.lit("bad_label"))
            .when(any_null(features), F.lit("null_feature"))
            .when(any_nan(features), F.lit("nan_feature")))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def windows_quality(df: DataFrame, id_col: str = "window_id") -> DataFrame:
    """One row profiling a narrow table: usable rows, label balance, each defect.

    Repeated rows (equal in all columns but the id) are counted from a grouped
    pass; the other counts are one global aggregate with map-side partial sums.
    """
    usable = usable_window()
    act = F.col("activity")
    profile = df.agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(usable).alias("usable_rows"),
        _count_if(usable & (act == 1)).alias("moving_rows"),
        _count_if(usable & (act == 0)).alias("still_rows"),
        _count_if(any_null(NARROW_FEATURES)).alias("null_feature_rows"),
        _count_if(any_nan(NARROW_FEATURES)).alias("nan_feature_rows"),
        _count_if(act.isNull()).alias("unlabelled_rows"),
        _count_if(act.isNotNull() & ~act.isin(0, 1)).alias("bad_label_rows"),
        _count_if(F.col("device_id").isNull()).alias("no_device_rows"))
    repeated = (repeated_groups(df, id_col)
                .agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint")))
    return profile.select("*", repeated.scalar().alias("repeated_rows"))


def rejected_windows(df: DataFrame, id_col: str = "window_id") -> DataFrame:
    """Windows the model cannot use, each with its first reason."""
    return (df.select(F.col(id_col), window_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def _row_text(df: DataFrame, columns: list[str]) -> Column:
    """A row as text that is equal exactly for rows that grouping treats as equal.

    JSON quotes and separates the values, and nulls keep their place; -0.0 is written as 0.0
    and times as microseconds, which JSON would cut to milliseconds.
    """
    def exact(field: T.StructField) -> Column:
        col = F.col(quoted(field.name))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            return col + F.lit(0.0)
        return F.unix_micros(col) if isinstance(field.dataType, T.TimestampType) else col

    by_name = {f.name: f for f in df.schema.fields}
    values = F.struct(*[exact(by_name[c]).alias(f"c{i}") for i, c in enumerate(columns)])
    return F.to_json(values, {"ignoreNullFields": "false"})


def row_digest(df: DataFrame, columns: list[str]) -> Column:
    """The SHA-256 of some columns of a row, equal exactly for rows that grouping by them treats as equal."""
    return F.unhex(F.sha2(_row_text(df, columns), 256))


def repeated_groups(df: DataFrame, id_col: str | list[str], keep: list[str] | None = None,
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Groups of rows equal in every column but ``id_col`` (null = null, NaN = NaN).

    Returns ``first_id`` (smallest id), ``copies``, the group's ``keep`` columns and the
    ``extra`` aggregates, for groups of two or more. Rows are grouped once, by the SHA-256
    of their text, so the shuffle moves a digest and the columns asked for, however wide
    the rows are.
    """
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    digest = row_digest(df, [c for c in df.columns if c not in ids])
    aggs = [F.min(ids[0]).alias("first_id"), F.count(F.lit(1)).alias("copies")]
    aggs += [F.any_value(quoted(c)).alias(c) for c in keep or []]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return df.groupBy(digest.alias("_row")).agg(*aggs).where(F.col("copies") >= 2).drop("_row")


def per_device(df: DataFrame) -> DataFrame:
    """Windows per device: all, usable, usable moving, first and last start."""
    usable = usable_window()
    return df.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("windows"),
        _count_if(usable).alias("usable_windows"),
        _count_if(usable & (F.col("activity") == 1)).alias("moving_windows"),
        F.min("window_start").alias("first_start"),
        F.max("window_start").alias("last_start"))


def feature_quantiles(df: DataFrame, features: list[str], probs: list[float]) -> DataFrame:
    """Approximate quantiles of several columns in one pass, one output row per column:
    feature, rows and q, an array of values of the column in the order of ``probs``."""
    found = sketched_quantiles(df, {c: F.col(quoted(c)) for c in features}, probs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(quoted(c)).alias("q")) for c in features]))
    return found.select("rows", stacked.alias("s")).select("s.feature", "rows", "s.q")
