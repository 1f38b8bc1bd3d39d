"""Column expressions for tokenization, blank-line detection and string length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything but a Unicode letter is a delimiter, so "don't" splits into "don" and "t".
WORD_SEPARATORS = r"[^\p{L}]+"
# A line is blank unless it contains a code point above U+0020 (space).
NON_BLANK_PATTERN = r"[^\x00-\x20]"
# Characters that require a surrogate pair (two code units) in UTF-16.
NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"


def split_tokens(text: Column | str) -> Column:
    """Split on runs of non-letters. Leading or trailing delimiters produce empty tokens."""
    return F.split(text, WORD_SEPARATORS, -1)


def extract_words(text: Column | str) -> Column:
    """Return the non-empty tokens, preserving order and case."""
    return F.array_remove(split_tokens(text), "")


def fold_case(token: Column | str) -> Column:
    """Lowercase using full Unicode case mapping, regardless of the executor locale.

    Apply this after tokenizing: U+0130 maps to a letter plus a combining mark, which the
    tokenizer would treat as a word boundary.
    """
    return F.lower(F.collate(token, "UNICODE")).cast("string")


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order."""
    return F.transform(extract_words(text), fold_case)


def has_letter(text: Column | str) -> Column:
    """Check whether the text contains at least one Unicode letter."""
    return F.rlike(text, F.lit(r"\p{L}"))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces and ASCII control characters."""
    return ~F.rlike(text, F.lit(NON_BLANK_PATTERN))


def utf16_length(text: Column | str) -> Column:
    """Return the length in UTF-16 code units; non-BMP characters such as emoji count as two."""
    n_chars = F.length(text)
    # In UTF-8, a non-BMP character takes three more bytes than an ASCII character.
    may_have_non_bmp = F.octet_length(text) - n_chars >= 3
    n_non_bmp = F.when(
        may_have_non_bmp, F.regexp_count(text, F.lit(NON_BMP_PATTERN))
    ).otherwise(0)
    return n_chars + n_non_bmp


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))
