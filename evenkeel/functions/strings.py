"""String and word helpers. U+0020 is the only word delimiter, and Unicode is never normalised."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_remove,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    size,
    split,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from evenkeel.functions.columns import ColumnOrName


def split_words(text: ColumnOrName) -> Column:
    """Split ``text`` on spaces and drop empty tokens."""
    return array_remove(split(text, " "), "")


def longest_length(words: ColumnOrName) -> Column:
    """Return the length of the longest word in code points, or 0 if there are no words."""
    return coalesce(array_max(transform(words, length)), lit(0))


def count_equal(words: ColumnOrName, word: str) -> Column:
    """Count the exact matches of ``word`` in ``words``."""
    return size(words) - size(array_remove(words, word))


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether ``text`` contains only single-byte characters."""
    return octet_length(text) == length(text)


def utf16_length(text: ColumnOrName) -> Column:
    """Return the length in UTF-16 code units, counting supplementary characters as two."""
    expanded_text = regexp_replace(text, r"[\x{10000}-\x{10FFFF}]", "__")
    return when(is_ascii(text), octet_length(text)).otherwise(length(expanded_text))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    translated_text = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii(text), lower(text)).otherwise(translated_text)


def ascii_capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character of ``text`` if it is an ASCII letter."""
    first = translate(
        substring(text, 1, 1), string.ascii_lowercase, string.ascii_uppercase
    )
    return concat(first, substr(text, lit(2)))


def capitalize(text: ColumnOrName) -> Column:
    """Uppercase the first character of ``text``. Unlike ``initcap``, leave the rest unchanged."""
    return concat(upper(substring(text, 1, 1)), substr(text, lit(2)))
