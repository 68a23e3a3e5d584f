"""JSON payload codecs for topic records.

Payloads are parsed once into a VARIANT and every later question (is it an
object, which fields are numbers, what is the label) is a column expression
on that value, evaluated inside whole-stage code generation.

A payload is usable when it is a JSON object under RFC 8259: null, empty or
truncated text, a leading byte-order mark, bare NaN or Infinity and
top-level arrays or scalars are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import TARGET

NUMERIC_VARIANT = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*|BOOLEAN)$"
NUMBER_VARIANT = "^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"
# A string that reads as a decimal number after trimming white space.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

REASON_NULL = "null_payload"
REASON_MALFORMED = "malformed"
REASON_NOT_OBJECT = "not_object"
REASON_NO_TIMESTAMP = "missing_timestamp"
REASON_BAD_LABEL = "bad_label"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(text) -> Column:
    """The payload as a VARIANT, or null when it is not valid JSON.

    The parser stops after the first complete value and ignores what follows.
    Inside brackets, anything but white space after the value is an error,
    unless the text closes the bracket itself; then a second element put
    behind the text is not found.
    """
    t = _col(text)

    def elements(*parts):
        return F.size(F.try_parse_json(F.concat(*parts)).try_cast("array<variant>"))

    alone = elements(F.lit("["), t, F.lit("]")) == 1
    open_to_the_end = ~t.contains("]") | (elements(F.lit("["), t, F.lit(",1]")) == 2)
    return F.when(alone & open_to_the_end, F.try_parse_json(t))


def as_object(variant) -> Column:
    """The payload's top-level fields, or null when it is not a JSON object."""
    return _map_cast(_col(variant))


def _map_cast(v: Column) -> Column:
    return v.try_cast("map<string, variant>")


def is_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(NUMBER_VARIANT)


def is_numeric(v: Column) -> Column:
    """A JSON number or boolean (booleans learn as 0/1)."""
    return F.schema_of_variant(v).rlike(NUMERIC_VARIANT)


def numeric_fields(fields, exclude: tuple[str, ...] = ()) -> Column:
    """MAP<STRING, DOUBLE> of every number or boolean field (true 1, false 0).

    Strings (even numeric ones), nulls, arrays and objects are left out.
    """
    m = _col(fields)
    kept = F.map_filter(m, lambda k, v: is_numeric(v) & ~k.isin(*exclude) if exclude else is_numeric(v))
    return F.transform_values(kept, lambda k, v: v.try_cast("double"))


def number_field(fields, name: str) -> Column:
    """A field as DOUBLE when it is a JSON number, else null."""
    v = _col(fields).getItem(name)
    return F.when(is_number(v), v.try_cast("double"))


def string_field(fields, name: str) -> Column:
    """A field as it was sent when it is a JSON string, else null."""
    v = _col(fields).getItem(name)
    return F.when(F.schema_of_variant(v) == "STRING", v.try_cast("string"))


def finite_double(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def with_parsed(records: DataFrame, text: str = "msg_value") -> DataFrame:
    """Adds ``_v`` (the payload as a VARIANT, null when not valid JSON) and
    ``_o`` (its top-level fields, null when not an object).

    The payload is parsed, and split into its fields, exactly once per row.  Both
    sit behind a generator, because filters on the fields would otherwise be
    pushed below the projection and do it again for every condition.
    """
    parsed = records.select("*", F.inline(F.array(F.struct(parse_payload(text).alias("_v")))))
    return parsed.select("*", F.inline(F.array(F.struct(_map_cast(F.col("_v")).alias("_o")))))


def rejection_reason(text: str = "msg_value", labelled: bool = False, parsed: str = "_v", obj: str = "_o") -> Column:
    """The first reason a record is unusable, or null when it is usable.

    Expects the columns added by ``with_parsed``.  Order: null payload,
    malformed JSON, not an object; for labelled records then a missing or
    non-numeric timestamp and a missing, null, string or non-finite label.
    """
    t = F.col(text)
    parsed = F.col(parsed)
    obj = F.col(obj)
    reason = (
        F.when(t.isNull(), F.lit(REASON_NULL))
        .when(parsed.isNull(), F.lit(REASON_MALFORMED))
        .when(obj.isNull(), F.lit(REASON_NOT_OBJECT))
    )
    if labelled:
        ts = number_field(obj, "timestamp")
        label = number_field(obj, TARGET)
        reason = reason.when(ts.isNull(), F.lit(REASON_NO_TIMESTAMP)).when(
            ~finite_double(label), F.lit(REASON_BAD_LABEL)
        )
    return reason


def encode_json(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A JSON object of the given columns; null and NaN are written as null.

    Doubles that are NaN or infinite become JSON null, since JSON has no
    spelling for them.
    """
    cols = columns if columns is not None else df.columns
    fields = []
    dtypes = dict(df.dtypes)
    for c in cols:
        if dtypes[c] in ("double", "float"):
            v = F.col(c)
            fields.append(F.when(finite_double(v), v).alias(c))
        else:
            fields.append(F.col(c).alias(c))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
