"""Column expressions shared by the payroll jobs.

Every helper returns a JVM-side ``Column`` so it stays inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every uploaded CSV field: the space
# (U+0020) and the double quote. Tabs and inner text are kept.
UPLOAD_TRIM_CHARS = '" '

# An integer field: optional sign, then ASCII digits only. ``\z`` anchors at the
# true end of input, so a trailing newline does not slip through.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A date field: ``yyyy-MM-dd`` optionally followed by one space and
# ``HH:mm:ss``; a bare date means midnight.
DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Strip runs of spaces and double quotes from both ends of a field."""
    return F.btrim(col_of(c), F.lit(UPLOAD_TRIM_CHARS))


def parse_long(c: Column | str) -> Column:
    """Parse cleaned text as a signed 64-bit integer; NULL unless the text is
    an optional sign followed by ASCII digits within the bigint range."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_datetime(c: Column | str) -> Column:
    """Parse cleaned text as ``timestamp_ntz``; NULL unless it is a real
    calendar date ``yyyy-MM-dd`` with an optional valid `` HH:mm:ss``.

    One anchored pattern test admits only those two shapes; the cast to
    ``timestamp_ntz`` then rejects impossible dates and times (February 30th,
    hour 24, second 60) and never involves a time zone.
    """
    c = col_of(c)
    return F.when(c.rlike(DATETIME_PATTERN), c.try_cast("timestamp_ntz"))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col_of(first), F.lit(" "), col_of(last))


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, computed exactly.

    The numerator is a bigint sum and the denominator a positive count. The
    quotient and remainder are taken in integer arithmetic, so the rounding
    decision never suffers from binary floating point (``201 / 200`` gives
    1.01). NULL when the denominator is 0 or NULL.
    """
    num = col_of(numerator)
    den = col_of(denominator)
    scale = 10 ** places
    magnitude = F.abs(num)
    rest = F.pmod(magnitude, den)
    whole = _exact_quotient(magnitude - rest, den)
    halves = F.lit(2 * scale) * rest + den
    fraction = _exact_quotient(halves - F.pmod(halves, F.lit(2) * den), F.lit(2) * den)
    # Whole units times the scale can exceed a bigint for huge means, so the
    # scaled count stays a 38-digit decimal; dividing it by the scale in
    # decimal is exact, and the one conversion to double rounds correctly.
    units = whole.cast("decimal(38,0)") * F.lit(scale) + fraction
    value = (units / F.lit(scale).cast("decimal(38,0)")).cast("double")
    # 0.0 - value keeps a negative ratio that rounds to zero at +0.0.
    return F.when(den > 0, F.when(num < 0, F.lit(0.0) - value).otherwise(value))


def _exact_quotient(multiple: Column, divisor: Column) -> Column:
    """Quotient of a bigint by one of its divisors, without a detour through
    floating point."""
    return (multiple.cast("decimal(38,0)") / divisor.cast("decimal(38,0)")).cast("bigint")


def exact_mean(c: Column | str, places: int = 2) -> Column:
    """Mean of a bigint column, rounded half away from zero; an aggregate."""
    return rounded_ratio(F.sum(col_of(c)), F.count(col_of(c)), places)
