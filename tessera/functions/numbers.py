"""Column expressions for vectors: decoding comma-separated numbers and NaN-free extremes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from each item of a message: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"

# A decimal number with ASCII digits only, optional sign, fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ITEM_SEPARATOR = ","


def decode_item(item: Column) -> Column:
    """One message item as a DOUBLE.

    Blank is 0; a decimal is its nearest double (overflow gives an infinity); Infinity,
    +Infinity, -Infinity and NaN are themselves; anything else is null.
    """
    text = F.trim(item, F.lit(ASCII_WHITESPACE))
    return (F.when(text == "", F.lit(0.0))
            .when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
            .when(text.isin("Infinity", "+Infinity"), F.lit(float("inf")))
            .when(text == "-Infinity", F.lit(float("-inf")))
            .when(text == "NaN", F.lit(float("nan"))))


def split_items(body: Column) -> Column:
    """The raw items of a message body; a trailing comma adds an empty last item."""
    return F.split(body, ITEM_SEPARATOR, -1)


def decode_vector(body: Column) -> Column:
    """ARRAY<DOUBLE> of decoded items, nulls in place of items that are not numbers."""
    return F.transform(split_items(body), decode_item)


def usable(values: Column) -> Column:
    """The elements that take part in extremes: NaN removed (nulls are skipped anyway)."""
    return F.filter(values, lambda x: ~F.isnan(x))


def array_smallest(values: Column) -> Column:
    """Smallest element ignoring null and NaN; null when nothing is left."""
    return F.array_min(usable(values))


def array_biggest(values: Column) -> Column:
    """Biggest element ignoring null and NaN; null when nothing is left."""
    return F.array_max(usable(values))


def finite_or_null(value: Column) -> Column:
    """The value, with NaN turned into null so min and max skip it."""
    return F.when(~F.isnan(value), value)


def encode_vector(values: Column) -> Column:
    """Comma-separated text of an array's elements, widened to DOUBLE.

    Each item reads back as the same double; NaN and null are written NaN and infinities
    Infinity and -Infinity. An empty array gives '' and a null array null.
    """
    return F.array_join(F.transform(values, lambda x: x.cast("double").cast("string")),
                        ITEM_SEPARATOR, "NaN")
