"""Number syntax, and number rendering as Spark column expressions.

Feeds carry numbers as text.  A field counts as a number only when it has plain
decimal syntax: an optional sign, digits with an optional point and fraction, an
optional exponent, optionally padded with characters U+0000 to U+0020 (the
characters a Java ``trim`` removes).  ``NaN``, ``Infinity``, ``inf``, hexadecimal
forms and type suffixes such as ``35d`` are not numbers, and neither is a value
so large that it reads back as infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number, padded with characters U+0000 to U+0020 on either side.
NUMBER_PATTERN = (
    r"\A[\x00-\x20]*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[\x00-\x20]*\z"
)


def is_number(field: Column) -> Column:
    """True when ``field`` has plain decimal number syntax (null stays false)."""
    return F.coalesce(field.rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(field: Column) -> Column:
    """The double value of ``field`` when it is a finite number, else null."""
    value = field.try_cast("double")
    return F.when(is_number(field) & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_decimal(x: Column) -> Column:
    """A double from 1e16 to 1e31, which has no fraction, as the decimal of exactly the same value.

    The double is cut in two at 2**40; both parts fit a long, and cutting them off is exact.
    """
    unit = F.lit(2.0**40)
    high = F.floor(x / unit)
    low = (x - high.cast("double") * unit).cast("long")
    return high.cast("decimal(20,0)") * F.lit(2**40).cast("decimal(13,0)") + low.cast("decimal(20,0)")


def few_digits(x: Column) -> Column:
    """A double from 1e16 to 1e31 with the fewest digits that read back as the same double."""
    whole = whole_decimal(x)
    size = F.length(whole.cast("string"))

    def rounded(digits: int) -> Column:
        unit = F.concat(F.lit("1"), F.repeat(F.lit("0"), size - digits)).cast("decimal(38,0)")
        half = F.call_function("div", unit, F.lit(2).cast("decimal(38,0)")).cast("decimal(38,0)")
        return F.call_function("div", whole + half, unit).cast("string")

    def read_back(digits: int) -> Column:
        return F.concat(rounded(digits), F.lit("E"), size - digits).cast("double")

    found = F.coalesce(
        *[F.when(read_back(n) == x, F.struct(rounded(n).alias("digits"), (size - n).alias("zeros"))) for n in (15, 16)],
        F.struct(rounded(17).alias("digits"), (size - 17).alias("zeros")),
    )
    digits = found["digits"]
    exponent = F.length(digits) + found["zeros"] - 1
    rest = F.regexp_replace(F.substring(digits, 2, 17), "(?<=.)0+$", "")
    return F.concat(F.substring(digits, 1, 1), F.lit("."), rest, F.lit("E"), exponent)


def java_text(x: Column) -> Column:
    """Render a double as Java's ``Double.toString`` does: ``95.0``, ``1.1E7``.

    This is the shortest decimal that reads back as the same double, with at
    least one digit after the point, in scientific form below 1e-3 and from 1e7.
    From 1e16 up some Java versions write a digit too many, so there the digits are
    worked out here.
    """
    size = F.abs(x)
    large = F.concat(F.when(x < 0, "-").otherwise(""), few_digits(size))
    return F.when((size >= F.lit(1e16)) & (size < F.lit(1e31)), large).otherwise(x.cast("string"))
