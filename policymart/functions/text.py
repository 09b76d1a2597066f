"""Normalization of code values, and encoding and decoding of code page 1252."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    decode,
    encode,
    length,
    lit,
    ltrim,
    octet_length,
    substring,
    translate,
    trim,
    when,
)

# Code page 1252 matches Latin-1 except for bytes 0x80 to 0x9F, which encode characters such as the
# euro sign. Spark supports only Latin-1 by default, so those characters are translated separately.
_CP1252_EXTRAS = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
_EXTRAS_AS_LATIN1 = _CP1252_EXTRAS.encode("cp1252").decode("latin-1")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces. Null input yields null."""
    return trim(text) == ""


def zero_pad(code: Column | str, width: int) -> Column:
    """Zero-pad a code to ``width``. Unlike ``lpad``, this truncates longer codes from the left."""
    return substring(concat(lit("0" * width), ltrim(code)), -width, width)


def restore_leading_zero(code: Column, width: int) -> Column:
    """Prepend one zero to codes shorter than ``width``, which lost it when stored as numbers."""
    return when(length(code) < width, concat(lit("0"), code)).otherwise(code)


def first_char(text: Column | str) -> Column:
    """Return the first character without trimming. An empty string stays empty."""
    return substring(text, 1, 1)


def decode_cp1252(raw_bytes: Column) -> Column:
    """Decode code page 1252 bytes to text."""
    return _translate(
        decode(raw_bytes, "ISO-8859-1"), _EXTRAS_AS_LATIN1, _CP1252_EXTRAS
    )


def encode_cp1252(text: Column) -> Column:
    """Encode text as code page 1252 bytes. An unsupported character fails the job."""
    return encode(_translate(text, _CP1252_EXTRAS, _EXTRAS_AS_LATIN1), "ISO-8859-1")


def _translate(text: Column, source: str, target: str) -> Column:
    # Most lines are pure ASCII and skip the character-by-character translation.
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(translate(text, source, target))
