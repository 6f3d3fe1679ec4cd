"""Column expressions for parsing file paths and decoding file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_valid_utf8,
    length,
    lit,
    make_valid_utf8,
    replace,
    sha2,
    substring_index,
    try_validate_utf8,
    unhex,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def file_name(path: Column) -> Column:
    return substring_index(path, "/", -1)


def parent_name(path: Column, root_name: str) -> Column:
    """Return the name of a file's parent directory, given its path relative to the root."""
    return when(
        path.contains("/"), substring_index(substring_index(path, "/", -2), "/", 1)
    ).otherwise(root_name)


def _apply_replacements(text: Column, *replacements: tuple[str, str]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def normalize_newlines(text: Column) -> Column:
    return _apply_replacements(text, ("\r\n", "\n"), ("\r", "\n"))


def decode_strictly(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if any byte is invalid."""
    return try_validate_utf8(content.cast("string"))


def decode_leniently(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes.

    Spark replaces invalid bytes with U+FFFD. Any U+FFFD already in the file is escaped so it survives their removal.
    """
    text = content.cast("string")
    escaped = _apply_replacements(text, ("~", "~0"), ("\ufffd", "~1"))
    repaired = _apply_replacements(
        make_valid_utf8(escaped), ("\ufffd", ""), ("~1", "\ufffd"), ("~0", "~")
    )
    return when(is_valid_utf8(text), text).otherwise(repaired)


def text_length(text: Column | str) -> Column:
    """Return the length in code points."""
    return length(text).cast("bigint")


def digest(content: Column | str) -> Column:
    """Return a 32-byte SHA-256 digest, used for comparisons to avoid shuffling the full text."""
    return unhex(sha2(content, 256))
