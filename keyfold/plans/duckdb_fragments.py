"""SQL fragments for the reference SQL that states each job's result in DuckDB.

The reference SQL restates the jobs' rules in plain SQL so the Spark jobs can
be checked against an independent engine.  DuckDB differs from Java and Spark in
a few places, which these fragments bridge:

* ``\\s`` in DuckDB's regular expressions lacks the vertical tab, so white space
  is spelled out as the six characters.
* ``upper`` maps ``ß`` to ``ẞ`` and leaves ``ﬁ`` and ``ŉ`` alone; the full mapping
  of those three characters is applied first.
* doubles print without Java's scientific form from 1e7 up, which is rebuilt
  from the shortest digits.
"""

from __future__ import annotations

# Plain decimal number padded with characters U+0000 to U+0020, as a full match.
NUMBER_RE = r"[\x00-\x20]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*"
EDGE_BLANKS_RE = r"^[\x00-\x20]+|[\x00-\x20]+$"
WHITESPACE_RE = r"[ \t\n\x0B\f\r]+"
# Full upper-case mappings that DuckDB's upper lacks, for the characters the feeds hold.
FULL_UPPER = (("ß", "SS"), ("ﬁ", "FI"), ("ŉ", "ʼN"))


def number(x: str) -> str:
    """The double value of text ``x`` when it is a finite plain number, else NULL."""
    stripped = f"regexp_replace({x}, '{EDGE_BLANKS_RE}', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{NUMBER_RE}') "
        f"AND isfinite(TRY_CAST({stripped} AS DOUBLE)) "
        f"THEN TRY_CAST({stripped} AS DOUBLE) END)"
    )


def is_number(x: str) -> str:
    return f"({number(x)} IS NOT NULL)"


def total(x: str) -> str:
    return f"SUM({x})"


def running_sum(x: str, partition: str, order: str = "seq") -> str:
    return f"SUM({x}) OVER (PARTITION BY {partition} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"


def java_text(x: str) -> str:
    """Text of a double as Java writes it (plain from 1e-3 to 1e7, else ``d.dddEn``)."""
    plain = f"CAST({x} AS VARCHAR)"
    whole = f"split_part(CAST(abs({x}) AS VARCHAR), '.', 1)"
    digits = f"rtrim({whole} || split_part(CAST(abs({x}) AS VARCHAR), '.', 2), '0')"
    scientific = (
        f"((CASE WHEN {x} < 0 THEN '-' ELSE '' END) || left({digits}, 1) || '.' || "
        f"(CASE WHEN length({digits}) > 1 THEN substr({digits}, 2) ELSE '0' END) || "
        f"'E' || CAST(length({whole}) - 1 AS VARCHAR))"
    )
    return (
        f"(CASE WHEN {x} IS NULL THEN NULL WHEN isnan({x}) THEN 'NaN' "
        f"WHEN {x} = 0 OR (abs({x}) >= 1e-3 AND abs({x}) < 1e7) THEN {plain} "
        f"ELSE {scientific} END)"
    )


def fields(value: str) -> str:
    """Comma-separated fields after dropping trailing empty ones (1-based list)."""
    return f"string_split(rtrim({value}, ','), ',')"


def upper_full(x: str) -> str:
    out = x
    for src, dst in FULL_UPPER:
        out = f"replace({out}, '{src}', '{dst}')"
    return f"upper({out})"


def normalize(v: str) -> str:
    collapsed = f"regexp_replace({v}, '{WHITESPACE_RE}', ' ', 'g')"
    return upper_full(f"regexp_replace({collapsed}, '{EDGE_BLANKS_RE}', '', 'g')")


def compact(v: str) -> str:
    trimmed = f"regexp_replace({v}, '{EDGE_BLANKS_RE}', '', 'g')"
    return upper_full(f"regexp_replace({trimmed}, '{WHITESPACE_RE}', '', 'g')")


def utf16_length(x: str) -> str:
    astral = f"regexp_replace({x}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')"
    return f"(length({x}) + length({astral}))"
