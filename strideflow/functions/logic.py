"""Boolean reductions over many columns that stay shallow in any plan.

The optimizer splits a filter into its conjuncts and rebuilds them as a left-nested
chain, so 561 ANDs become 561 levels of nesting that overflow the stack of code
generation. The conditions are therefore packed into one array and tested with a
single ``array_contains``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conds: list[Column]) -> Column:
    """True when every condition is true; null or false otherwise (as AND)."""
    return ~F.array_contains(F.array(*conds), F.lit(False))


def any_of(conds: list[Column]) -> Column:
    """True when some condition is true; null or false otherwise (as OR)."""
    return F.array_contains(F.array(*conds), F.lit(True))
