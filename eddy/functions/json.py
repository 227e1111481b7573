"""Lenient JSON parsing of order messages, built on Spark's own JSON reader.

A message is *accepted* when its bytes are valid UTF-8 holding exactly one
JSON object, surrounded by optional white space. Producers write unquoted
field names (``brokerId:"b3"``) and single quotes, so both are allowed; the
reader options below switch those on and keep everything else strict.

``from_json`` alone stops reading after the first complete value, so text
after the object (``{...} junk``) would pass. Wrapping the text as
``[`` text ``]`` and asking for an array of exactly one object catches every
trailer except one that starts with ``]``; that case, which needs a ``]`` in
the text, is checked again with the text wrapped as the value of an object,
where ``]`` is illegal. Together the two wrappers accept exactly one object.

Fields are read as text: strings as written after unescaping, numbers and
booleans as their JSON text, nested values as JSON text, null or missing as
null. ``messageId`` is also offered as a BIGINT, taken only from a JSON
integer that fits in 64 bits; Spark's VARIANT type tells integers from
strings and decimals without a second parse.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader options: lenient names and quotes, strict about everything else.
JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
    "mode": "PERMISSIVE",
}

# The fields of an order message that the jobs read.
MESSAGE_FIELDS = ("messageId", "topic", "brokerId", "orderId", "messageType")

_GUARD = T.StructType([T.StructField("v", T.StructType([]))])
_ANY_VALUE = T.StructType(
    [T.StructField("v", T.StringType()), T.StructField("_corrupt_record", T.StringType())]
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(value: Column | str) -> Column:
    """The value as a string when its bytes are valid UTF-8, else null."""
    value = _col(value)
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _fields_schema(text_fields: Iterable[str], int_fields: Iterable[str]) -> T.StructType:
    fields = [T.StructField(n, T.VariantType()) for n in int_fields]
    fields += [T.StructField(n, T.StringType()) for n in text_fields]
    return T.StructType(fields)


def _wrapped(text: Column, schema: T.StructType) -> tuple[Column, Column]:
    """(array-wrapped parse, closing check) of ``text``; see the module notes."""
    arr = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)
    closed = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
        F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _GUARD, JSON_OPTIONS)
        .getField("v")
        .isNotNull()
    )
    return arr, closed


def json_object(text: Column | str, schema: T.StructType) -> Column:
    """Parse ``text`` leniently; a struct of ``schema`` when it is exactly one object, else null.

    As a plain expression this may be evaluated once per use; prefer
    :func:`with_json_object`, which parses each row exactly once.
    """
    arr, closed = _wrapped(_col(text), schema)
    return F.when(closed & (F.size(arr) == 1), F.get(arr, 0))


def with_json_object(df: DataFrame, text: Column, schema: T.StructType, name: str) -> DataFrame:
    """Add column ``name``: the parsed object of ``text`` (null unless exactly one object).

    The parse runs inside a generator (``inline`` of a one-element array), so
    its result is a new attribute: the optimizer cannot copy the parse into
    each filter or projection that reads a field, and every row is parsed
    once however many fields are used. Unused fields are pruned from the
    JSON schema by Spark's JSON expression optimization.
    """
    arr, closed = _wrapped(text, schema)
    parsed = df.select("*", F.inline(F.array(F.struct(arr.alias("_arr"), closed.alias("_closed")))))
    obj = F.when(F.col("_closed") & (F.size("_arr") == 1), F.get(F.col("_arr"), 0))
    return parsed.withColumn(name, obj).drop("_arr", "_closed")


def bigint_or_null(variant: Column) -> Column:
    """A VARIANT holding a JSON integer in 64-bit range as BIGINT; anything else null."""
    return F.when(
        F.schema_of_variant(variant) == F.lit("BIGINT"), F.variant_get(variant, "$", "bigint")
    )


def parse_messages(
    df: DataFrame,
    value: str = "value",
    text_fields: Iterable[str] = ("topic", "brokerId", "orderId", "messageType"),
    int_fields: Iterable[str] = ("messageId",),
    keep_rejected: bool = False,
) -> DataFrame:
    """Add the message fields parsed from the binary column ``value``.

    Integer fields come out as BIGINT, text fields as STRING. Without
    ``keep_rejected`` only accepted messages are returned; with it every row
    is kept and the boolean column ``accepted`` tells them apart.
    """
    text_fields, int_fields = list(text_fields), list(int_fields)
    schema = _fields_schema(text_fields, int_fields)
    parsed = with_json_object(df, utf8_text(value), schema, "_msg")
    cols = [bigint_or_null(F.col("_msg").getField(n)).alias(n) for n in int_fields]
    cols += [F.col("_msg").getField(n).alias(n) for n in text_fields]
    out = parsed.select("*", *cols, F.col("_msg").isNotNull().alias("accepted"))
    if not keep_rejected:
        out = out.where("accepted").drop("accepted")
    return out.drop("_msg")


def accepted_message(value: Column | str) -> Column:
    """True when the bytes hold exactly one lenient JSON object."""
    return json_object(utf8_text(value), T.StructType([])).isNotNull()


def field_text(value: Column | str, field: str) -> Column:
    """One top-level field of an accepted message as text; null for rejected messages.

    The result is a struct with the single field ``v``: null struct means the
    message was rejected, a null ``v`` means the field was null or missing.
    As a plain expression it may be evaluated once per use; to filter on it
    and select it, parse with :func:`with_json_object` instead.
    """
    schema = T.StructType([T.StructField(field, T.StringType())])
    obj = json_object(utf8_text(value), schema)
    return F.when(obj.isNotNull(), F.struct(obj.getField(field).alias("v")))


def _single_value(text: Column) -> Column:
    arr = F.from_json(
        F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(T.StringType()), JSON_OPTIONS
    )
    closed = F.when(F.instr(text, "]") == 0, F.lit(True)).otherwise(
        F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), _ANY_VALUE, JSON_OPTIONS)
        .getField("_corrupt_record")
        .isNull()
    )
    return F.coalesce((F.size(arr) == 1) & closed, F.lit(False))


def with_columns_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns computed exactly once per row.

    The expressions are evaluated inside a generator, so later filters and
    projections read the stored result instead of re-evaluating a copy.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_reject_reason(df: DataFrame, value: str = "value", name: str = "reason") -> DataFrame:
    """Add ``name``: why each row's ``value`` is rejected, null when accepted (computed once)."""
    return with_columns_once(df, **{name: reject_reason(value)})


def reject_reason(value: Column | str) -> Column:
    """Why a message is not accepted: null, not_utf8, empty, not_object or malformed.

    Returns null for accepted messages. The first reason that applies wins.
    """
    value = _col(value)
    text = value.cast("string")
    # An accepted value is never null, invalid or blank, so testing
    # acceptance first gives the same answer and spares accepted rows the rest.
    return (
        F.when(accepted_message(value), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("null"))
        .when(~F.is_valid_utf8(value), F.lit("not_utf8"))
        .when(text.rlike(r"^[ \t\r\n]*$"), F.lit("empty"))
        .when(_single_value(text), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
