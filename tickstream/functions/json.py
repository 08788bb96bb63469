"""JSON helpers: strict parse options, validity tests and envelope encoding.

Spark's JSON reader is lenient by default: it accepts single quotes and the
bare tokens NaN and Infinity.  The feed is standard JSON (RFC 8259), so those
extensions are switched off.  Per-field type errors leave the field NULL and
keep its neighbours (partial results), which is what a mistyped size or a
quoted price needs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
JSON_SPACE = " \t\n\r"
# An array that ends and is followed by a key.  Only a text with one could close the array it is read in.
_AFTER_ARRAY = r"\][ \t\n\r]*,[ \t\n\r]*\""


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8 text; NULL for NULL or for invalid UTF-8."""
    return F.when(F.is_valid_utf8(raw), raw.cast("string"))


def parse_strict(text: Column, schema: T.StructType) -> Column:
    return F.from_json(text, schema, STRICT_JSON)


def json_string(value: Column) -> Column:
    """The text of a VARIANT that holds a JSON string; NULL for any other JSON type or NULL."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def read_whole(text: Column, schema: T.DataType) -> Column:
    """Reads ``text`` as one value of ``schema``, together with what ``is_whole`` needs to check that it is one.

    The JSON reader stops after the first value, so the text is read inside an
    array that a known number follows: text after the value would break or
    lengthen the array.  The value is ``["m"][0]`` of the result.  Select the result
    as a column of its own, so that each text is read once.
    """
    wrapped = T.StructType([T.StructField("m", T.ArrayType(schema)), T.StructField("end", T.LongType())])
    return F.from_json(F.concat(F.lit('{"m":['), text, F.lit('],"end":'), F.octet_length(text).cast("string"), F.lit("}")), wrapped, STRICT_JSON)


_END = T.StructType([T.StructField("end", T.LongType())])


def is_whole(read: Column, text: Column) -> Column:
    """True when the whole text was one JSON value; surrounding white space is allowed, and repeated keys are valid JSON.

    A text can only pass wrongly by closing the array itself and going on with
    another key.  The few texts that hold such a place are read once more as the
    value of a key, where a closing bracket too many is an error.
    """
    size = F.octet_length(text)
    as_value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":'), size.cast("string"), F.lit("}")), _END, STRICT_JSON)
    stays_inside = F.when(text.rlike(_AFTER_ARRAY), as_value["end"] == size).otherwise(F.lit(True))
    return F.coalesce((F.size(read["m"]) == 1) & (read["end"] == size) & stays_inside, F.lit(False))


def is_json_text(text: Column) -> Column:
    """True when the whole text is one JSON value of any kind."""
    return is_whole(read_whole(text, T.StringType()), text)


def is_blank(text: Column) -> Column:
    """Empty or JSON white space only."""
    return F.length(F.trim(text, F.lit(JSON_SPACE))) == 0


def envelope_json(tag: Column, frame_text: Column) -> Column:
    """The published record ``{"tag": tag, "data": frame}`` as JSON text.

    The frame's own text goes in unchanged, so no number or repeated key is altered.
    """
    tagged = F.to_json(F.struct(tag.alias("tag")))
    start = F.when(tag.isNull(), F.lit("{")).otherwise(F.concat(F.substr(tagged, F.lit(1), F.length(tagged) - 1), F.lit(",")))
    return F.concat(start, F.lit('"data":'), F.trim(frame_text, F.lit(JSON_SPACE)), F.lit("}"))
