"""The legacy single-precision wire route for feature values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nine significant digits always identify a single-precision value.
_MAX_FLOAT_DIGITS = 9


def _at_most_six_digits(x: Column) -> Column:
    """Whether x is the double of a decimal with at most 6 significant digits.

    Such a decimal survives a trip through single precision and is the shortest
    decimal of its float, so it passes unchanged. Tested by arithmetic: scale x to
    six integer digits by a power of ten (exact up to 10^22), round, scale back and
    compare; the checks stay inside generated code. Values outside 1e-15..1e15 take
    the general route.
    """
    shift = F.lit(5) - F.floor(F.log10(F.abs(x)))
    power = F.pow(F.lit(10.0), F.abs(shift))
    scaled = F.when(shift >= 0, x * power).otherwise(x / power)
    whole = F.round(scaled)
    back = F.when(shift >= 0, whole / power).otherwise(whole * power)
    in_range = (F.abs(x) > F.lit(1e-15)) & (F.abs(x) < F.lit(1e15))
    return F.coalesce(in_range & (back == x), F.lit(False))


def _shortest_decimal(f: Column, exact: Column) -> Column:
    """The shortest decimal (1..9 significant digits) that reads back to float ``f``.

    One small loop over the digit counts rather than nine spelled-out candidates per
    column, so the generated code of a stage stays small; it runs only for values
    the arithmetic test above cannot settle.
    """
    def step(found: Column, digits: Column) -> Column:
        pattern = F.concat(F.lit("%."), (digits - 1).cast("string"), F.lit("e"))
        candidate = F.call_function("format_string", pattern, exact).try_cast("double")
        return F.when(found.isNotNull(), found).when(candidate.cast("float") == f, candidate)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_MAX_FLOAT_DIGITS)), F.lit(None).cast("double"), step)


def via_single_precision(x: Column) -> Column:
    """Round a double to the nearest single-precision value, write that as the shortest
    decimal that reads back to it, and read the decimal as double.

    0.1 gives 0.1 and 9.8625 gives 9.8625, while 0.123456789 gives 0.12345679: the
    values a model sees when its training data travelled as 32-bit floats and text.
    """
    f = x.cast("float")
    exact = f.cast("double")
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(f) | (F.abs(exact) == F.lit(float("inf"))), exact)
            .when(_at_most_six_digits(x), x)
            .otherwise(F.coalesce(_shortest_decimal(f, exact), exact)))
