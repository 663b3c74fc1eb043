"""Strict JSON parsing and numeric coercion of loosely typed JSON values.

Fields that the source types inconsistently are read as variants, which distinguish ``true`` from
``"true"`` and a JSON null from a missing key.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from coinstrata.functions.columns import evaluate_once
from coinstrata.functions.numbers import finite_or_null
from coinstrata.schemas import TEXT, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Sign, digits, fraction and exponent. Spark's cast alone would also accept 'NaN', '7d' and hex.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"

# JSON types keyed by the first three letters of Spark's variant type name; all others are numbers.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}

# Holds every 64-bit integer, with a scale larger than the precision of a double.
_DECIMAL_TYPE = "decimal(38,18)"


def _end_marker(text: Column) -> Column:
    """Return a sentinel to append to ``text`` to detect trailing content.

    Spark stops at the end of the first JSON value and ignores the rest. If the sentinel directly
    follows that value, there was no trailing content. It is a hash, so the text cannot contain it.
    """
    return F.xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one complete JSON value."""
    marker = _end_marker(text)
    pair = F.from_json(
        F.format_string("[%s,%s]", text, marker), ArrayType(TEXT), _STRICT_JSON_OPTIONS
    )
    return text.isNotNull() & F.slice(pair, 2, 2).eqNullSafe(F.array(marker))


def parse_json_objects(text: Column, object_type: DataType, marker_key: str) -> Column:
    """Parse text that is exactly one JSON array of objects; return null for anything else.

    ``object_type`` is a struct or map type, and ``marker_key`` a key of it that can hold a string.
    """
    marker = _end_marker(text)
    wrapped = F.concat(
        F.lit('{"pair":['), text, F.lit(f',[{{"{marker_key}":"'), marker, F.lit('"}]]}')
    )
    wrapper_schema = build_schema(
        pair=ArrayType(ArrayType(object_type)), malformed=TEXT
    )

    def unwrap(parsed: Column) -> Column:
        objects = F.get(parsed["pair"], 0)
        trailer = F.get(parsed["pair"], 1)
        is_complete = parsed["malformed"].isNull() & (
            F.get(trailer, 0)[marker_key].try_cast(TEXT) == marker
        )
        return F.when(is_complete & F.forall(objects, F.isnotnull), objects)

    return evaluate_once(
        F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def with_numbers_quoted(text: Column, keys: Sequence[str]) -> Column:
    """Quote the numeric values of ``keys`` in JSON text if they have a fraction or an exponent.

    The parser would otherwise read them as doubles and lose precision.
    """
    key_pattern = rf'"(?:{"|".join(keys)})"[ \t\r\n]*:[ \t\r\n]*'
    number_pattern = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d+)?(?:[eE][+-]?\d+)?"
    return F.regexp_replace(text, f"({key_pattern})({number_pattern})", '$1"$2"')


def _variant_kind(value: Column) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 3)


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object'; null if missing."""
    type_names = F.create_map(
        *[F.lit(text) for entry in _JSON_TYPES.items() for text in entry]
    )
    type_name = F.try_element_at(type_names, _variant_kind(value))
    return F.when(value.isNotNull(), F.coalesce(type_name, F.lit("number")))


def number_text(value: Column) -> Column:
    """Convert a JSON number, decimal string or boolean (1 or 0) to a numeric string, else null.

    Going through a string keeps precision a double would lose and is faster than casting a variant.
    """
    kind = _variant_kind(value)
    text = value.cast(TEXT)
    return (
        F.when(~kind.isin(*_JSON_TYPES), F.to_json(value))
        .when(kind == "BOO", value.cast("int").cast(TEXT))
        .when((kind == "STR") & text.rlike(_DECIMAL_PATTERN), text)
    )


def to_float(digits: Column) -> Column:
    """Cast a ``number_text`` result to double; null on overflow."""
    return finite_or_null(digits.try_cast("double"))


def _parse_decimal(digits: Column) -> Column:
    """Cast a ``number_text`` result to decimal; null if its magnitude is 1e20 or more.

    The magnitude is checked as a double first, so that inputs such as '1e-999999999' never reach
    the decimal parser.
    """
    magnitude = F.abs(digits.try_cast("double"))
    return F.when(magnitude < 1e-18, F.lit(0).cast(_DECIMAL_TYPE)).when(
        magnitude < 1e20, digits.try_cast(_DECIMAL_TYPE)
    )


def _significant_digits(digits: Column) -> Column:
    """Strip the sign, decimal point, exponent, and leading and trailing zeros."""
    return F.btrim(F.regexp_replace(digits, r"[eE].*|\D", ""), F.lit("0"))


def to_integer(digits: Column) -> Column:
    """Round a ``number_text`` result to the nearest long, ties to even; null on overflow."""

    def round_half_even(parsed: Column) -> Column:
        # An apparent tie may differ from .5 by less than the decimal's scale can represent.
        raw_digits = _significant_digits(digits)
        parsed_digits = _significant_digits(parsed.cast(TEXT))
        is_false_tie = (F.abs(parsed % 1) == 0.5) & (raw_digits != parsed_digits)
        nearest = F.when(
            (raw_digits > parsed_digits) == (parsed > 0), F.ceil(parsed)
        ).otherwise(F.floor(parsed))
        return (
            F.when(is_false_tie, nearest).otherwise(F.bround(parsed)).try_cast("long")
        )

    is_short_integer = digits.rlike(r"\A-?\d{1,18}\z")
    return F.when(is_short_integer, digits.try_cast("long")).otherwise(
        evaluate_once(_parse_decimal(digits), round_half_even)
    )


def has_fraction(digits: Column) -> Column:
    """Check whether a ``number_text`` result has a fraction, even one below double precision."""
    number = digits.try_cast("double")

    def is_fractional(parsed: Column) -> Column:
        return (parsed % 1 != 0) | (
            _significant_digits(digits) != _significant_digits(parsed.cast(TEXT))
        )

    has_decimal_fraction = F.coalesce(
        evaluate_once(_parse_decimal(digits), is_fractional), F.lit(False)
    )
    return (number != F.rint(number)) | has_decimal_fraction


def overflows_integer(value: Column) -> Column:
    """Check whether a JSON value overflows a signed 64-bit integer. Never returns null."""
    digits = number_text(value)
    is_bigint = F.schema_of_variant(value).eqNullSafe("BIGINT")
    return ~is_bigint & digits.isNotNull() & to_integer(digits).isNull()
