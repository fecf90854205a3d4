"""Positional extraction from delimited text, such as a struct rendered as text.

A struct cast to text reads ``{v1, v2, ...}``; splitting it on a delimiter and
casting each part by position gives typed columns without naming any field. This
is how older jobs recovered fields from printed records; ``single_precision_fields``
reproduces their float -> text -> double route for model parity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def struct_text(struct: Column) -> Column:
    """A struct as text: ``{v1, v2, ...}`` (nulls as the text null)."""
    return struct.cast("string")


def positional_fields(text: Column, fields: list[tuple[str, int, str]], delimiter: str = ", ",
                      strip: str = "{}") -> list[Column]:
    """Split ``text`` on ``delimiter`` (a regular expression) after trimming ``strip``
    characters from both ends, and return one column per (name, position, type).

    Positions are zero-based; a missing position or a part that does not cast gives
    null instead of an error.
    """
    parts = F.split(F.btrim(text, F.lit(strip)), delimiter)
    return [F.get(parts, pos).try_cast(dtype).alias(name) for name, pos, dtype in fields]


def single_precision_fields(payload: Column, names: list[str], outputs: list[str]) -> list[Column]:
    """Numbers of a JSON payload read as 32-bit floats, printed and read back as doubles,
    by position, as jobs that declared their wire fields as floats saw them."""
    schema = T.StructType([T.StructField(n, T.FloatType()) for n in names])
    text = struct_text(F.from_json(payload, schema))
    return positional_fields(text, [(o, i, "double") for i, o in enumerate(outputs)])
