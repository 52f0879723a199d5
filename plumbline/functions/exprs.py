"""Column expressions that every job builds on.

All of them are plain Catalyst expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default reference time for freshness and staleness grading.
DEFAULT_AS_OF = "2027-01-01 00:00:00"

# Money is carried as exact two-decimal values for arithmetic.
MONEY = "decimal(18,2)"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A delivered two-decimal double as an exact decimal."""
    return col(c).cast(MONEY)


def round_half_up(c: str | Column, scale: int) -> Column:
    """Round halves away from zero and return a double.

    On decimals Spark rounds exactly; on doubles it rounds the shortest
    decimal form of the value, which is exact for ratios of whole counts.
    """
    return F.round(col(c), scale).cast("double")


def round_half_even(c: str | Column, scale: int) -> Column:
    """Round halves to even (banker's rounding) and return a double."""
    return F.bround(col(c), scale).cast("double")


def percent(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """100 * num / den rounded halves away from zero; null when den is 0."""
    return round_half_up(F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double")), scale)


def ratio_half_even(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """num / den rounded halves to even; null when den is 0."""
    return round_half_even(F.try_divide(col(num).cast("double"), col(den).cast("double")), scale)


def as_of_literal(as_of: str) -> Column:
    return F.lit(as_of).cast("timestamp_ntz")


def epoch_micros(c: str | Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone.

    Computed in wall-clock space, so the session time zone never shifts it.
    """
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), col(c).cast("timestamp_ntz"))


def hours_crossed(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from start to end (both truncated to the hour)."""
    return (
        F.floor(epoch_micros(end) / F.lit(_MICROS_PER_HOUR))
        - F.floor(epoch_micros(start) / F.lit(_MICROS_PER_HOUR))
    ).cast("long")


def elapsed_hours(start: str | Column, end: str | Column) -> Column:
    """Exact elapsed hours, fractional."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(float(_MICROS_PER_HOUR))


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(1_000_000.0)


def null_spike_severity(pct: str | Column, warn: float = 5.0, critical: float = 20.0) -> Column:
    """CRITICAL above `critical`, WARNING above `warn`, else OK."""
    p = col(pct)
    return F.when(p > critical, "CRITICAL").when(p > warn, "WARNING").otherwise("OK")


def staleness_severity(hours: str | Column, warn: int = 24, critical: int = 48) -> Column:
    h = col(hours)
    return F.when(h > critical, "CRITICAL").when(h > warn, "WARNING").otherwise("OK")


def norm_name(c: str | Column) -> Column:
    """Table names compared after trimming blanks and upper-casing."""
    return F.upper(F.trim(col(c)))


def norm_severity(c: str | Column) -> Column:
    return F.upper(F.trim(col(c)))


# Model prices in dollars per million tokens.
INPUT_USD_PER_MTOK = 3.0
OUTPUT_USD_PER_MTOK = 15.0


def token_cost(input_tokens: str | Column, output_tokens: str | Column) -> Column:
    """Call cost in dollars, nulls read as 0, rounded to 6 decimals halves up.

    Computed on decimals so that the rounding is exact.
    """
    i = F.coalesce(col(input_tokens), F.lit(0)).cast("decimal(20,0)")
    o = F.coalesce(col(output_tokens), F.lit(0)).cast("decimal(20,0)")
    cost = i * F.lit(INPUT_USD_PER_MTOK).cast("decimal(4,1)") + o * F.lit(OUTPUT_USD_PER_MTOK).cast("decimal(4,1)")
    return F.round(cost / F.lit(1_000_000).cast("decimal(7,0)"), 6).cast("double")
