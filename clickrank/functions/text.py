"""Text tokenization and click-log timestamp parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    collate,
    lit,
    lower,
    regexp_replace,
    split,
    substring,
    substring_index,
    try_make_timestamp_ntz,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F, for use inside a regex character class.
WHITE_SPACE = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Click-log timestamp format, for example 2/23/2024 9:05:58 PM.
LOG_TIME_PATTERN = (
    r"\A\d{1,2}/\d{1,2}/(?!0000)\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"
)


def pieces(text: Column) -> Column:
    """Split text on whitespace into non-empty tokens. Null input returns an empty array."""
    # Excluding printable ASCII first and then splitting on plain spaces is ten times faster than
    # matching every character against the full whitespace class.
    normalized = regexp_replace(
        coalesce(text, lit("")), f"[[^ -~]&&[{WHITE_SPACE}]]", " "
    )
    return array_remove(split(normalized, " "), "")


def lower_case(text: Column) -> Column:
    """Lowercase text using the default Unicode case mapping, regardless of the system locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def title_words(title: Column, max_tokens: int) -> Column:
    """Return a title's first ``max_tokens`` lowercase tokens. Punctuation is not stripped."""
    return F.slice(pieces(lower_case(title)), 1, max_tokens)


def log_time(text: Column) -> Column:
    """Parse a click-log timestamp as ``TIMESTAMP_NTZ``, or return null if it is invalid."""
    parts = (
        substring_index(text, "/", 1),
        substring_index(substring_index(text, "/", 2), "/", -1),
        substring(substring_index(text, " ", 1), -4, 4),
        substring_index(substring_index(text, ":", 1), " ", -1),
        substring(text, -8, 2),
        substring(text, -5, 2),
    )
    month, day, year, hour, minute, second = (part.try_cast("int") for part in parts)
    hour = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    return when(
        text.rlike(LOG_TIME_PATTERN),
        try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )
