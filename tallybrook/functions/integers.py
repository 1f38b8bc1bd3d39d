"""Parse and format integers as decimal strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits. A plain cast would also accept surrounding whitespace.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# For sums of squares and products, which can overflow 64 bits.
EXACT_INTEGER_TYPE = "decimal(38, 0)"


def parse_int(text: Column) -> Column:
    """Parse a string or UTF-8 bytes as a 32-bit integer, returning null if invalid."""
    text = text.cast("string")
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def int_or_default(text: Column, default: int = 0) -> Column:
    """Like :func:`parse_int`, but return ``default`` for null, malformed or overflowing values."""
    return F.coalesce(parse_int(text), F.lit(default))


def decimal_bytes(number: Column) -> Column:
    """Encode an integer's decimal representation as UTF-8 bytes."""
    return number.cast("string").cast("binary")
