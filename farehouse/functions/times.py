"""Wall-clock time expressions, independent of the session time zone and daylight saving time."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`epoch_micros`."""
    return duration // timedelta(microseconds=1)


def parse_timestamp(text: str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS``, returning null for malformed input.

    Surrounding spaces, a ``T`` separator and fractional seconds are allowed. The format is
    validated first because Spark's cast also accepts bare years and time zone offsets.
    """
    validated_text = f"if(trim({text}) RLIKE r'{_TIMESTAMP_PATTERN}', {text}, NULL)"
    return expr(f"try_cast({validated_text} AS timestamp_ntz)")


def _epoch_micros(timestamp: str) -> str:
    # With any format argument, Spark preserves a timestamp_ntz's microseconds, whereas a plain cast
    # would shift them by the session time zone. This is much cheaper than interval arithmetic.
    return f"unix_micros(to_timestamp_ltz({timestamp}, 'y'))"


def epoch_micros(timestamp: str) -> Column:
    """Return wall-clock microseconds since the Unix epoch."""
    return expr(_epoch_micros(timestamp))


def time_slot(timestamp: str, width_micros: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    micros = _epoch_micros(timestamp)
    return expr(f"({micros} - pmod({micros}, {width_micros})) div {width_micros}")


def slot_start(bucket: str, width_micros: int) -> Column:
    """Return the start timestamp of a :func:`time_slot` bucket."""
    return expr(
        f"TIMESTAMP_NTZ '1970-01-01' + ({bucket}) * INTERVAL {width_micros} MICROSECONDS"
    )


def duration_minutes(start: str, end: str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional minutes."""
    return expr(duration_minutes_sql(start, end))


def duration_minutes_sql(start: str, end: str) -> str:
    """Return :func:`duration_minutes` as a SQL string for use in a larger expression."""
    return f"({_epoch_micros(end)} - {_epoch_micros(start)}) / {MINUTE}"


def rounded_minutes(start: str, end: str) -> Column:
    """Round :func:`duration_minutes` to decimal(8,2), ties away from zero; null on overflow."""
    half_hundredths = (
        f"({_epoch_micros(end)} - {_epoch_micros(start)}) div {MINUTE // 200}"
    )
    hundredths = f"({half_hundredths} + if({end} < {start}, -1, 1)) div 2"
    return expr(f"cast(try_cast({hundredths} AS decimal(8,0)) * 0.01 AS decimal(8,2))")


def date_parts(timestamp: str) -> dict[str, Column]:
    """Return year, month and day expressions keyed by their warehouse column names."""
    return {
        "anio": expr(f"year({timestamp})"),
        "mes": expr(f"month({timestamp})"),
        "dia": expr(f"day({timestamp})"),
    }


def weekday(timestamp: str) -> Column:
    """Return the day of week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(f"dayofweek({timestamp}) - 1")


def is_weekend(timestamp: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return expr(f"dayofweek({timestamp}) IN (1, 7)")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return expr(f"trunc(date({timestamp}), 'month')")


def month_end(timestamp: str) -> Column:
    """Return the exclusive end of the timestamp's month: the first day of the next month."""
    return expr(f"last_day(date({timestamp})) + 1")
