"""Strict, JVM-side decoding of JSON message payloads.

A payload must be UTF-8 text holding exactly one JSON object, white space around it
allowed. Names match case-sensitively and unknown keys are ignored. A number in a
float field is read straight to double (``0.1`` stays ``0.1``), while text,
booleans, objects and arrays are type errors even when they look numeric; the bare
``NaN`` and ``Infinity`` tokens are numbers.

Each payload is parsed twice by ``from_json``, both times as the first element of an
array whose second and last element is a marker. The parser itself then rejects a
byte-order mark, trailing text and truncated text, and a payload that closes the array
early or holds a second object leaves the marker in another place:

* a *typed* parse reads each field as its declared type (double, int, bigint); a
  value of another JSON type comes back null, the other fields are kept;
* a *text* parse reads each field as a string: the raw JSON of numbers, objects and
  arrays, the content of strings, and null only when the field is absent or null.

A field is then a number when the typed value is set, except that the typed parse
also turns the strings "NaN" and "Infinity" into doubles: those are told apart by
the text form, which the parser writes quoted only for the bare tokens. So each
field is classified with null tests and a string comparison, no hand-written
parser or Python UDF; the decode runs the same on streams.

The per-field expressions are produced as SQL text: a wide message has hundreds of
fields, and building each expression as a Python ``Column`` costs a round trip to
the JVM per function call, while one SQL string per projection is parsed by the
JVM in one go.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideflow.functions.names import quoted

# Status of a record, in the order the checks apply.
NULL_VALUE = "null_value"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"
MISSING_FEATURE = "missing_feature"
NON_FINITE = "non_finite"
VALID = "valid"
STATUSES = (NULL_VALUE, MALFORMED, BAD_TYPE, MISSING_FEATURE, NON_FINITE, VALID)

_JSON_WHITE_SPACE = " \t\n\r"
# How the text parse writes the bare non-finite number tokens.
_QUOTED_SPECIALS = "'\"NaN\"', '\"Infinity\"', '\"-Infinity\"'"
# Epoch seconds that a timestamp can hold (microseconds in 64 bits).
_MIN_EPOCH_SECONDS = -9223372036854
_MAX_EPOCH_SECONDS = 9223372036854
# Stands after the payload in the parsed array; seeing it there shows that the payload closed all it opened.
_END_FIELD = "#end of payload"
_STRICT = {"allowSingleQuotes": "false"}
_ISO_TIMESTAMP = r"^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?(Z|[+-]\\d{2}:\\d{2})?\\z"
_HAS_ZONE = r"(Z|[+-]\\d{2}:\\d{2})\\z"

def payload_text(value: Column) -> Column:
    """The payload bytes as text (validity is checked separately)."""
    return value.cast("string")


def _wire_type(data_type: T.DataType) -> T.DataType:
    """The type a field is parsed as: timestamps arrive as epoch seconds or text."""
    return T.LongType() if isinstance(data_type, T.TimestampType) else data_type


def parse_typed(text: Column, schema: T.StructType) -> Column:
    """``[text]`` parsed with each field as its declared type; null if not valid JSON."""
    return _parse(text, [T.StructField(f.name, _wire_type(f.dataType)) for f in schema.fields])


def parse_text(text: Column, field_names: list[str]) -> Column:
    """``[text]`` parsed with every field as a string; null if not valid JSON."""
    return _parse(text, [T.StructField(n, T.StringType()) for n in field_names])


def parse_fields(text: Column) -> Column:
    """``[text]`` parsed with all its fields, whatever their names, as maps of names to text."""
    return _parse_items(text, T.MapType(T.StringType(), T.StringType()))


def _parse(text: Column, fields: list[T.StructField]) -> Column:
    return _parse_items(text, T.StructType([*fields, T.StructField(_END_FIELD, T.StringType())]))


def _parse_items(text: Column, item: T.DataType) -> Column:
    """``[text, end marker]`` parsed as an array of objects, single-quoted names refused."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END_FIELD}":"1"}}]')), T.ArrayType(item), _STRICT)


def one_object(parsed: Column, text: Column) -> Column:
    """True when ``text`` is exactly one JSON object (``parsed``: either parse of it)."""
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0))[_END_FIELD].isNull()
                      & (F.get(parsed, F.lit(1))[_END_FIELD] == "1") & F.is_valid_utf8(text)
                      & F.btrim(text, F.lit(_JSON_WHITE_SPACE)).startswith("{"), F.lit(False))


# -- SQL text for one field: ``ty`` its typed value, ``tx`` its text form. -----------

def field_sql(obj: str, name: str) -> str:
    """SQL for one field of a struct column, whatever characters its name holds."""
    return f"{obj}.{quoted(name)}"


def number_sql(ty: str, tx: str) -> str:
    """The field's JSON number as double; null when absent or of another JSON type.

    The typed value counts unless it is a non-finite double that the text parse
    shows was a string ("NaN" as text rather than the bare NaN token).
    """
    finite = f"NOT isnan({ty}) AND abs({ty}) <> double('inf')"
    return (f"CASE WHEN {tx} IS NOT NULL AND {ty} IS NOT NULL "
            f"AND ({finite} OR {tx} IN ({_QUOTED_SPECIALS})) THEN {ty} END")


def iso_timestamp_sql(s: str) -> str:
    """ISO-8601 text with T or space, up to 6 fraction digits, zone Z or +-hh:mm;
    without a zone the time is UTC whatever the session time zone."""
    zoned = f"CASE WHEN {s} RLIKE '{_HAS_ZONE}' THEN {s} ELSE concat({s}, 'Z') END"
    return f"CASE WHEN {s} RLIKE '{_ISO_TIMESTAMP}' THEN try_cast({zoned} AS TIMESTAMP) END"


def timestamp_sql(ty: str, tx: str) -> str:
    """A JSON integer of epoch seconds, or ISO-8601 text (a JSON string); else null."""
    return (f"CASE WHEN {ty} BETWEEN {_MIN_EPOCH_SECONDS} AND {_MAX_EPOCH_SECONDS} "
            f"THEN timestamp_seconds({ty}) "
            f"WHEN {ty} IS NULL AND {tx} IS NOT NULL THEN {iso_timestamp_sql(tx)} END")


def typed_sql(ty: str, tx: str, data_type: T.DataType) -> str:
    """A non-feature field decoded to its declared type; null when of another JSON type.

    Numbers come from the typed parse (a JSON integer for int fields, any number for
    doubles); strings from the text parse, when the typed parse did not see a number.
    """
    if isinstance(data_type, T.TimestampType):
        return timestamp_sql(ty, tx)
    if isinstance(data_type, T.StringType):
        return f"CASE WHEN {tx} IS NOT NULL AND NOT startswith({tx}, '{{') AND NOT startswith({tx}, '[') THEN {ty} END"
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return number_sql(ty, tx)
    return ty


def any_sql(terms: list[str]) -> str:
    """True when some term is true, false otherwise (never null)."""
    return f"coalesce(array_contains(array({', '.join(terms)}), true), false)"


def status_sql(value: str, text: str, ok: str, texts: list[str], values: list[str]) -> str:
    """First status that applies to a record; see ``STATUSES`` for the order.

    ``ok`` says the payload is one object; ``texts`` are the feature fields' text
    forms (null when absent or JSON null) and ``values`` their decoded numbers, in
    the same order: a field with text but no number holds another JSON type.
    """
    bad = [f"({t} IS NOT NULL AND {v} IS NULL)" for t, v in zip(texts, values)]
    absent = [f"{t} IS NULL" for t in texts]
    not_finite = [f"(isnan({v}) OR abs({v}) = double('inf'))" for v in values]
    return (f"CASE WHEN {value} IS NULL OR octet_length({value}) = 0 THEN '{NULL_VALUE}' "
            f"WHEN NOT is_valid_utf8({text}) OR NOT {ok} THEN '{MALFORMED}' "
            f"WHEN {any_sql(bad)} THEN '{BAD_TYPE}' "
            f"WHEN {any_sql(absent)} THEN '{MISSING_FEATURE}' "
            f"WHEN {any_sql(not_finite)} THEN '{NON_FINITE}' "
            f"ELSE '{VALID}' END")
