"""Zone-free time arithmetic.

Readings carry zoneless producer times (TIMESTAMP_NTZ); the broker stamps
instants (TIMESTAMP). These helpers never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def ntz_micros(ntz) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zoneless time (read as UTC).

    Built from the calendar fields, because Spark's timestamp difference on
    zoneless times passes through the session time zone (and shifts times that
    fall in a daylight-saving gap).
    """
    t = _col(ntz)
    return (F.unix_date(t.cast("date")).cast("long") * F.lit(MICROS_PER_DAY)
            + F.hour(t).cast("long") * F.lit(3_600 * MICROS_PER_SECOND)
            + F.minute(t).cast("long") * F.lit(60 * MICROS_PER_SECOND)
            + (F.date_part(F.lit("SECOND"), t) * F.lit(MICROS_PER_SECOND)).cast("long"))


def micros_to_ntz(micros) -> Column:
    """The zoneless time ``micros`` microseconds after 1970-01-01 00:00:00 (inverse of :func:`ntz_micros`)."""
    m = _col(micros)
    days = F.floor(m / F.lit(MICROS_PER_DAY))
    rest = m - days * F.lit(MICROS_PER_DAY)
    d = F.date_from_unix_date(days.cast("int"))
    secs = (F.pmod(rest, F.lit(60 * MICROS_PER_SECOND)).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast(
        "decimal(8,6)")
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.floor(rest / F.lit(3_600 * MICROS_PER_SECOND)).cast("int"),
                                F.floor(F.pmod(rest, F.lit(3_600 * MICROS_PER_SECOND)) / F.lit(60 * MICROS_PER_SECOND))
                                .cast("int"), secs)


def instant_micros(ts) -> Column:
    return F.unix_micros(_col(ts))


def instant_to_utc_ntz(ts) -> Column:
    """The UTC wall-clock time of an instant, as a zoneless time."""
    return micros_to_ntz(instant_micros(ts))


def floor_ntz(ntz, seconds: int) -> Column:
    """Cut a zoneless time down to a multiple of ``seconds`` (hour = 3600)."""
    t = _col(ntz)
    zero = F.lit(0)
    if seconds == 3600:
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), zero, zero)
    if seconds == 60:
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), zero)
    if seconds == 1:
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t),
                                    F.second(t).cast("decimal(8,6)"))
    step = seconds * MICROS_PER_SECOND
    m = ntz_micros(t)
    return micros_to_ntz(m - F.pmod(m, F.lit(step)))


def floor_instant(ts, seconds: int) -> Column:
    """Cut an instant down to a multiple of ``seconds`` of UTC time, as an instant."""
    step = seconds * MICROS_PER_SECOND
    m = instant_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(step)))


def ntz_date(ntz) -> Column:
    """Calendar date of a zoneless time, with no zone shift."""
    return _col(ntz).cast("date")


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return instant_to_utc_ntz(ts).cast("date")


def seconds_between_ntz(earlier, later) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (zoneless), truncated toward zero."""
    diff = ntz_micros(later) - ntz_micros(earlier)
    return F.when(diff >= 0, F.floor(diff / F.lit(MICROS_PER_SECOND))).otherwise(
        -F.floor(-diff / F.lit(MICROS_PER_SECOND))).cast("long")


def lag_seconds(instant, ntz) -> Column:
    """Instant minus zoneless time read as UTC, in seconds with microsecond precision."""
    return (instant_micros(instant) - ntz_micros(ntz)).cast("double") / F.lit(1e6)
