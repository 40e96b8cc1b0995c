"""Column helpers shared by every operator.

Each helper returns a ``Column`` built only from built-in Spark functions, so it
stays inside whole-stage code generation and never calls back into Python.
Several of them pin down calendar and text rules whose Spark defaults differ
from the conventions the business rules are stated in (hour and second
boundaries, Sunday-based weekdays, title case after any non-letter).
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(ts: datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{ts:%Y-%m-%d %H:%M:%S.%f}'")


def date_lit(d: date) -> Column:
    return F.expr(f"DATE '{d:%Y-%m-%d}'")


def clean_id(c: Column | str) -> Column:
    """Identifiers compare trimmed and lower-cased."""
    return F.lower(F.trim(col_of(c)))


def lower_trim(c: Column | str) -> Column:
    return F.lower(F.trim(col_of(c)))


def upper_trim(c: Column | str) -> Column:
    return F.upper(F.trim(col_of(c)))


def title_case(c: Column | str) -> Column:
    """Trim, then upper-case every letter that follows a non-letter and lower-case the rest.

    Spark's ``initcap`` only capitalises after spaces; names such as
    ``o'neil-smith`` must become ``O'Neil-Smith``. The string is split into
    characters and each one looks at its predecessor, all JVM-side.
    """
    s = F.trim(col_of(c))
    chars = F.split(s, "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(s.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(titled, ""))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz``, free of the session zone."""
    return (col_of(c) - F.expr(_EPOCH_NTZ)).cast("interval second").cast("bigint")


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: 10:59 to 11:01 is 1.

    Negative when ``end`` precedes ``start``; null when either is null.
    """
    return F.floor(epoch_seconds(end) / 3600) - F.floor(epoch_seconds(start) / 3600)


def second_boundaries(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed: both times truncated to whole seconds, then subtracted."""
    return epoch_seconds(end) - epoch_seconds(start)


def day_of_week_sun0(c: Column | str) -> Column:
    """Day of week with Sunday 0 and Saturday 6 (Spark's ``dayofweek`` starts Sunday at 1)."""
    return (F.dayofweek(col_of(c)) - 1).cast("int")


def safe_divide(n: Column | str, d: Column | str) -> Column:
    """Double quotient; 0 when the divisor is 0 or null. A null numerator stays null."""
    n, d = col_of(n), col_of(d)
    return F.when(d != 0, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def ratio_or_null(n: Column | str, d: Column | str) -> Column:
    """Double quotient that is null when the divisor is 0 or null."""
    n, d = col_of(n), col_of(d)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def min_max_norm(x: Column | str, lo: Column | str, hi: Column | str, invert: bool = False) -> Column:
    """(x - lo) / (hi - lo), or one minus that; 0 in both forms unless hi > lo."""
    x, lo, hi = col_of(x).cast("double"), col_of(lo).cast("double"), col_of(hi).cast("double")
    scaled = (x - lo) / (hi - lo)
    return F.when(hi > lo, (F.lit(1.0) - scaled) if invert else scaled).otherwise(F.lit(0.0))


def within_days(ts: Column | str, days: int, anchor: datetime) -> Column:
    """True when ``ts`` is on or after ``anchor`` minus ``days``; there is no upper bound."""
    from datetime import timedelta

    return col_of(ts) >= ntz(anchor - timedelta(days=days))


def cents_to_dollars(c: Column | str) -> Column:
    return F.round(col_of(c).cast("double") / 100, 2)


def capped(x: Column | str, divisor: float) -> Column:
    """min(x / divisor, 1) as a double."""
    return F.least(col_of(x).cast("double") / F.lit(float(divisor)), F.lit(1.0))


def round_half_away(c: Column | str, places: int) -> Column:
    """Round half away from zero, done on decimals so 1.005 becomes 1.01 exactly as written."""
    return F.round(col_of(c).cast("decimal(38,10)"), places).cast("double")


def count_true(c: Column | str) -> Column:
    return F.count_if(F.coalesce(col_of(c), F.lit(False)))


def as_money(c: Column | str) -> Column:
    return col_of(c).cast("decimal(38,2)")
