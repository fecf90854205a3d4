"""Allowing or blocking pages by fixed rules and by the reputation of their hosts.

A host's share of bad pages is estimated from labelled ones. Few labels say little, so each
host is shrunk towards its registered domain, the domain towards its suffix and the suffix
towards the whole crawl: every level has a beta prior around the level above, and how strong
it is follows from how much the groups of that level really differ (empirical Bayes). A host
is blocked only if its share is high with near certainty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideflow.functions.names import quoted
from strideflow.workspace import fresh_path

#: Suffixes of two labels below which anyone can register a domain; any other suffix has one label.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "ne.jp",
                      "or.jp", "co.kr", "co.in", "co.za", "com.ar", "com.br", "com.cn", "com.mx", "com.tr", "com.tw")
#: A prior counts as at least one and at most this many labelled pages.
STRONGEST_PRIOR = 10_000.0


class Rule(NamedTuple):
    """Allows or blocks a host and its subdomains, below a path."""

    verdict: str  # 'allow' or 'block'
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; '' without it."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the next ``?`` or ``#``; '' for an url without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: list[Rule], host: Column, path: Column, value: str) -> Column:
    """``value`` ('name' or 'verdict') of the longest rule that fits, the longer host winning ties; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.lit(rule.host + rule.path if value == "name" else rule.verdict)).otherwise(found)
    return found


def _levels(host: Column) -> dict[str, Column]:
    """The groups that a host belongs to, from the widest to the host itself."""
    name = F.regexp_replace(host, r"^.*@|\.?(:[0-9]*)?$", "")
    labels = F.split(name, r"\.")
    last = lambda n: F.array_join(F.slice(labels, F.greatest(F.size(labels) - n + 1, F.lit(1)), n), ".")
    number = F.regexp_like(name, F.lit(r"^[0-9.]+$|^\["))  # an address has no registered domain
    two = last(2).isin(*TWO_LABEL_SUFFIXES)
    return {"suffix": F.when(number, "").when(two, last(2)).otherwise(last(1)),
            "domain": F.when(number, name).when(two, last(3)).otherwise(last(2)), "host": host}


def _strength(groups: DataFrame) -> float:
    """How many labelled pages the prior of a level counts for.

    By moments: what the groups' shares differ from ``prior`` beyond chance gives the
    correlation of outcomes within a group, and that the size of the prior.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    gap = F.col("bad") / F.col("labelled") - F.col("prior")
    sums = groups.where("labelled > 0").agg(
        F.sum(F.col("labelled") * gap * gap - chance), F.sum(chance * (F.col("labelled") - 1))).first()
    beyond, most = (s or 0.0 for s in sums)
    alike = min(max(beyond / most if most > 0 else 0.0, 1 / (STRONGEST_PRIOR + 1)), 0.5)
    return 1 / alike - 1


def lower_bounds(a: np.ndarray, b: np.ndarray, doubt: float) -> np.ndarray:
    """The ``doubt`` quantiles of beta distributions, from their densities over the log odds."""
    centre, width = np.log(a / b), np.sqrt(1 / a + 1 / b)
    # the density falls off like exp(a * x) to the left and exp(-b * x) to the right
    steps = np.linspace(-1.0, 1.0, 1025)
    reach = np.where(steps < 0, (8 * width + 20 / a)[:, None], (8 * width + 20 / b)[:, None])
    x = centre[:, None] + steps * reach
    log = -a[:, None] * np.logaddexp(0, -x) - b[:, None] * np.logaddexp(0, x)
    density = np.exp(log - log.max(1, keepdims=True))
    area = np.cumsum((density[:, 1:] + density[:, :-1]) / 2 * np.diff(x), axis=1)
    share = np.column_stack([np.zeros(len(a)), area / area[:, -1:]])
    at = np.array([np.interp(doubt, s, row) for s, row in zip(share, x)])
    return 1 / (1 + np.exp(-at))


def reputations(outcomes: DataFrame, doubt: float = 0.05) -> DataFrame:
    """What is known of every host: ``bad_share`` (expected) and ``bad_bound``.

    ``outcomes`` has one row per page, ``host`` and ``bad`` (true, false, or null if nobody
    labelled the page). A host's share exceeds ``bad_bound`` with probability 1 - ``doubt``.
    Returns one row per host, also with ``labelled`` and ``bad`` (pages). Pages are counted
    before anything is shuffled, so a host with most of the pages costs no more than others.
    """
    spark = outcomes.sparkSession
    path = fresh_path(spark, "tables", "host-counts")
    (outcomes.groupBy("host").agg(F.count("bad").alias("labelled"), F.count_if("bad").alias("bad"))
     .withColumns({k: v for k, v in _levels(F.col("host")).items() if k != "host"}).write.parquet(path))
    hosts = spark.read.parquet(path)
    bad, labelled = hosts.agg(F.coalesce(F.sum("bad"), F.lit(0)), F.coalesce(F.sum("labelled"), F.lit(0))).first()
    above, on = None, None
    for level in ("suffix", "domain", "host"):
        keys = [level] if on is None else [level, on]
        groups = hosts.groupBy(*keys).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
        groups = (groups.withColumn("prior", F.lit((bad + 0.5) / (labelled + 1))) if above is None
                  else groups.join(above.select(on, F.col("bad_share").alias("prior")), on))
        strength = _strength(groups)
        a = F.col("prior") * strength + F.col("bad")
        above = groups.withColumn("a", a).withColumn("b", strength + F.col("labelled") - F.col("a")).withColumn(
            "bad_share", F.col("a") / (F.col("a") + F.col("b")))
        on = level

    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                part = batch.slice(start, 2048)
                low = lower_bounds(part.column("a").to_numpy(), part.column("b").to_numpy(), doubt)
                yield pa.RecordBatch.from_arrays([*part.columns[:4], pa.array(low)],
                                                 names=[*part.schema.names[:4], "bad_bound"])

    return above.select("host", "labelled", "bad", "bad_share", "a", "b").mapInArrow(
        bounds, "host string, labelled long, bad long, bad_share double, bad_bound double")


def judge(pages: DataFrame, labels: DataFrame, rules: list[Rule], keep: list[str], page_column: str = "page_id",
          url_column: str = "url", most_bad: float = 0.5, doubt: float = 0.05) -> DataFrame:
    """A verdict on every page, as ``row`` (the kept columns) beside the findings.

    ``labels`` has ``id`` (of a page) and ``bad`` (true or false); a page with several labels
    is bad if any says so, and labels without an id or outcome do not count. Rules come
    first; a page that none fits is blocked if the share of bad pages on its host exceeds
    ``most_bad`` with probability 1 - ``doubt``, and else allowed. Returns ``row``, ``host``,
    ``path``, ``rule`` (its host and path, or null), ``verdict``, ``bad_share`` and ``bad_bound``.

    Every page gives one row, repeated ones too. Urls that are null or lack ``://`` have an
    empty host and path, and share the reputation of that host. Without labels, only rules block.
    """
    url = F.col(quoted(url_column)).cast("string")
    row = F.struct(*[F.col(quoted(c)) for c in keep]).alias("row")
    placed = pages.select(row, F.col(quoted(page_column)).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"))
    outcomes = labels.where("id IS NOT NULL AND bad IS NOT NULL").groupBy("id").agg(F.bool_or("bad").alias("bad"))
    known = reputations(placed.select("id", "host").join(outcomes, "id", "left").select("host", "bad"), doubt)
    # written, so that its size is known: a small table goes to all tasks, a large one is joined by sorting
    path = fresh_path(pages.sparkSession, "tables", "host-reputations")
    known.select("host", "bad_share", "bad_bound").write.parquet(path)
    judged = placed.drop("id").join(pages.sparkSession.read.parquet(path), "host", "left")
    fixed = lambda value: fitting_rule(rules, F.col("host"), F.col("path"), value)
    own = F.when(F.col("bad_bound") > most_bad, "block").otherwise("allow")
    return judged.select("row", "host", "path", fixed("name").alias("rule"),
                         F.coalesce(fixed("verdict"), own).alias("verdict"), "bad_share", "bad_bound")
