"""Key-hash buckets that do not depend on partitioning or task order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_bucket(key: Column | str, seed: int = 100, buckets: int = 100) -> Column:
    """First 8 hex digits of md5('<seed>:' || key), read unsigned, modulo ``buckets``.

    The same key always gets the same bucket, whatever the partitioning, so a split
    built on it is repeatable and can be recomputed row by row on any executor.
    """
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
