"""Text normalisation and the four moderation rules as Spark column expressions.

White space means the six characters space, tab, LF, VT, FF and CR (Java's
``\\s``).  Trimming removes every character from U+0000 to U+0020 at both ends,
as Java's ``String.trim`` does.  Upper-casing applies full, locale-free
Unicode case mapping (``ß`` becomes ``SS``, ``ﬁ`` becomes ``FI``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of the six white space characters: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# The characters that trimming removes at the start and the end of a string.
EDGE_BLANKS = "".join(map(chr, range(0x21)))
# Line terminators other than LF and CR; a pattern dot does not cross them.
LINE_TERMINATORS = "[\\u0085\\u2028\\u2029]"

# Words that make a message a dead letter, matched as whole space-separated pieces.
BLOCKED_WORDS = ("HACK", "SPAM", "XXX")
# Longest clean message, in UTF-16 code units.
MAX_LENGTH = 100


def trim_blanks(v: Column) -> Column:
    """Remove characters U+0000 to U+0020 from both ends."""
    return F.btrim(v, F.lit(EDGE_BLANKS))


def upper(v: Column) -> Column:
    """Upper-case by the Unicode rules whatever the locale of the JVM.

    ``i`` and ``j`` are the letters that some locales map in a way of their own, so they
    are mapped first.
    """
    return F.upper(F.translate(v, "ij", "IJ"))


def normalize(v: Column) -> Column:
    """Collapse white space runs to one space, trim both ends, upper-case."""
    return upper(trim_blanks(F.regexp_replace(v, WHITESPACE_RUN, " ")))


def compact(v: Column) -> Column:
    """Trim both ends, delete every white space character, upper-case."""
    return upper(F.regexp_replace(trim_blanks(v), WHITESPACE_RUN, ""))


def utf16_length(v: Column) -> Column:
    """Length in UTF-16 code units: a character above U+FFFF counts as two."""
    return (F.octet_length(F.encode(v, "UTF-16BE")) / 2).cast("long")


def is_blank(n: Column) -> Column:
    """Rule: nothing is left after normalising."""
    return n == F.lit("")


def has_repeated_x(n: Column) -> Column:
    """Rule: two adjacent ``X`` and no line terminator that a pattern dot stops at.

    This is a whole-string ``.*XX.*`` match: U+0085, U+2028 or U+2029 anywhere in
    the text keeps it from matching.
    """
    return (F.instr(n, "XX") > 0) & ~n.rlike(LINE_TERMINATORS)


def blocked_pattern(words: Sequence[str]) -> str:
    """Pattern matching one of ``words`` as a whole piece between single spaces."""
    alternatives = "|".join(rf"\Q{w}\E" for w in words)
    return rf"(?:\A| )(?:{alternatives})(?= |\z)"


def has_blocked_word(n: Column, words: Sequence[str] = BLOCKED_WORDS) -> Column:
    """Rule: a piece of the text split at single spaces equals a blocked word."""
    return n.rlike(blocked_pattern(words))


def is_too_long(n: Column, limit: int = MAX_LENGTH) -> Column:
    """Rule: more than ``limit`` UTF-16 code units.

    Code points give a lower bound and UTF-8 bytes an upper bound on UTF-16
    units, so the exact count is only taken for texts between the two.
    """
    return (
        F.when(F.length(n) > limit, True)
        .when(F.octet_length(n) <= limit, False)
        .otherwise(utf16_length(n) > limit)
    )
