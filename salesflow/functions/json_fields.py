"""Field access on JSON message values through Spark's variant type.

A value is parsed once into a variant (``parse_json_value``); every field rule
below then reads the binary variant, which keeps JSON types apart: an absent
field, a JSON null, a string, a number, a boolean and a container are all
distinguishable, which typed ``from_json`` cannot do.

Rules used across the project:

* *text* of a field: a JSON string unchanged, a number or boolean as its JSON
  text.
* *number* of a field: a JSON number, or a string holding a number.
* *whole number*: a JSON number with no fraction in the target range, or a
  string holding such a number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Characters Java's String.isBlank treats as white space: Unicode space
# separators except the no-break spaces (U+00A0, U+2007, U+202F), the line and
# paragraph separators, tab, LF, VT, FF, CR and U+001C to U+001F.
JAVA_BLANK_REGEX = r"^[\t\n\x0B\f\r\x1C-\x1F\x20\u1680\u2000-\u2006\u2008-\u200A\u2028\u2029\u205F\u3000]*\z"

# Decimal integer text: optional minus sign, digits, nothing else.
DECIMAL_INTEGER_REGEX = r"^-?[0-9]+\z"

# Decimal number text as JSON writes it, also with a plus sign, leading zeros
# or white space around it; not the hexadecimal, suffixed or named forms that
# a cast to double takes.
NUMBER_REGEX = r"^[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*\z"

_NUMERIC_KINDS = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path(name: str) -> str:
    """JSON path of a top-level field."""
    return f"$.{name}" if name.replace("_", "").isalnum() else "$['" + name.replace("'", "\\'") + "']"


def parse_json_value(value: Column | str) -> Column:
    """Parse message text into a variant; null when the text is not JSON.

    The parser stops at the end of the first value.  Read as the only item of
    an array, a value with other text behind it is not JSON or not alone, unless
    that text starts by closing the array.  A value with a closing bracket is
    therefore read as the field of an object too: no text can close both."""
    text = _col(value)
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    sound = F.when(text.contains("]"), in_object.isNotNull()).otherwise(F.lit(True))
    wrapped = F.when(sound, F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
    alone = lambda v: F.when(F.variant_get(v, "$[1]", "variant").isNull(), F.variant_get(v, "$[0]", "variant"))
    return F.get(F.transform(F.array(wrapped), alone), F.lit(0))


def is_json_object(value: Column | str, parsed: Column | str) -> Column:
    """True when the text parsed and its top-level value is an object.

    The common case (text starting with ``{``) is a prefix test; only text
    with leading JSON white space reaches the anchored regex, and neither
    copies the value."""
    text = _col(value)
    starts_object = text.startswith("{") | text.rlike(r"^[ \t\r\n]+\{")
    return _col(parsed).isNotNull() & starts_object


def field(v: Column | str, name: str) -> Column:
    """The field as a variant: SQL null when absent, variant null for JSON null."""
    return F.variant_get(_col(v), path(name), "variant")


def present(v: Column | str, name: str) -> Column:
    """The field exists and is not JSON null."""
    f = field(v, name)
    return f.isNotNull() & ~F.is_variant_null(f)


def kind(v: Column | str, name: str) -> Column:
    """JSON type of the field as Spark names it (STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<..>, ARRAY<..>, VOID); null when absent."""
    return F.schema_of_variant(field(v, name))


def _variant_text(v: Column | str, name: str) -> Column:
    return F.try_variant_get(_col(v), path(name), "string")


def _text_as_sent(v: Column | str, name: str, value: Column | str, container: Callable[[Column], Column]) -> Column:
    """Text of a field, with ``container`` applied to the text of an array or object.

    A variant keeps neither the zeros of 7.0 nor the order of an object's
    fields, so fractions and containers are read from the message text.  Other
    fields cost one look at their first character."""
    t = _variant_text(v, name)
    sent = F.from_json(_col(value), StructType([StructField(name, StringType())]))[name]
    # from "-" to ":" lie the digits
    special = t.between("-", ":") | t.startswith("{") | t.startswith("[")
    exact = F.when(kind(v, name).rlike("^(DECIMAL|DOUBLE|FLOAT)"), sent)
    exact = exact.when(kind(v, name).rlike("^(OBJECT|ARRAY)"), container(sent)).otherwise(t)
    return F.when(special, exact).otherwise(t)


def raw_text(v: Column | str, name: str, value: Column | str = "value") -> Column:
    """Strings unchanged, numbers and booleans as they stand in the message,
    containers as compact JSON text."""
    return _text_as_sent(v, name, value, lambda sent: F.get_json_object(sent, "$"))


def is_container(v: Column | str, name: str) -> Column:
    """True when the field is a JSON array or object.

    The type is only inspected when the text could be a container, so the
    common scalar case costs one string check."""
    t = _variant_text(v, name)
    maybe = t.startswith("{") | t.startswith("[")
    return F.when(maybe, kind(v, name).rlike(r"^(OBJECT|ARRAY)")).otherwise(F.lit(False))


def scalar_text(v: Column | str, name: str, value: Column | str = "value") -> Column:
    """Text of a string, number or boolean field; null for containers, JSON
    null or absence."""
    return _text_as_sent(v, name, value, lambda _: F.lit(None).cast("string"))


def is_json_string(v: Column | str, name: str) -> Column:
    return F.coalesce(kind(v, name) == F.lit("STRING"), F.lit(False))


def string_only(v: Column | str, name: str) -> Column:
    """The field when it is a JSON string; null for every other type."""
    return F.when(is_json_string(v, name), _variant_text(v, name))


def is_json_number(v: Column | str, name: str) -> Column:
    return F.coalesce(kind(v, name).rlike(_NUMERIC_KINDS), F.lit(False))


def number(v: Column | str, name: str) -> Column:
    """A JSON number or a string holding a number, as double; else null."""
    t = _variant_text(v, name)
    return F.when(t.rlike(NUMBER_REGEX), F.try_variant_get(_col(v), path(name), "double"))


def json_number(v: Column | str, name: str) -> Column:
    """Only a JSON number (never a string), as double."""
    return F.when(is_json_number(v, name), F.try_variant_get(_col(v), path(name), "double"))


def whole_number(v: Column | str, name: str, spark_type: str = "bigint") -> Column:
    """A whole JSON number in range of ``spark_type``, or a string holding one."""
    t = _variant_text(v, name)
    as_int = F.try_variant_get(_col(v), path(name), spark_type)
    as_double = F.try_variant_get(_col(v), path(name), "double")
    return F.when(t.rlike(NUMBER_REGEX) & (as_int == as_double), as_int)


def json_whole_number(v: Column | str, name: str, spark_type: str = "bigint") -> Column:
    """A whole JSON number (not a string) in range of ``spark_type``."""
    return F.when(is_json_number(v, name), whole_number(v, name, spark_type))


def lenient_long(v: Column | str, name: str) -> Column:
    """A number read leniently, 0 when unusable.

    Integers as they are, fractions truncated toward zero, strings read as such
    a number after trimming, true as 1, anything else (absent, null, false,
    containers, other text) as 0."""
    direct = F.try_variant_get(_col(v), path(name), "bigint")
    via_double = number(v, name).try_cast("bigint")
    return F.coalesce(direct, via_double, F.lit(0).cast("bigint"))


def is_blank(text: Column) -> Column:
    """Empty or only Java white space."""
    return text.rlike(JAVA_BLANK_REGEX)


def decimal_integer(text: Column) -> Column:
    """Decimal integer text in the bigint range, as bigint; else null."""
    return F.when(text.rlike(DECIMAL_INTEGER_REGEX), text.try_cast("bigint"))
