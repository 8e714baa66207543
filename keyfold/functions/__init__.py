"""Column expressions shared by every operator."""

from keyfold.functions.fields import field, field_count, split_fields
from keyfold.functions.once import with_column_once
from keyfold.functions.numbers import (
    is_number,
    java_text,
    parse_number,
)
from keyfold.functions.text import (
    compact,
    has_blocked_word,
    has_repeated_x,
    is_blank,
    is_too_long,
    normalize,
    trim_blanks,
    utf16_length,
)

__all__ = [
    "compact",
    "field",
    "field_count",
    "has_blocked_word",
    "has_repeated_x",
    "is_blank",
    "is_number",
    "is_too_long",
    "java_text",
    "normalize",
    "parse_number",
    "split_fields",
    "trim_blanks",
    "utf16_length",
    "with_column_once",
]
