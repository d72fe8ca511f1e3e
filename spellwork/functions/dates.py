"""Date parsing, reporting periods and month arithmetic under several definitions of a month.

Timestamps are timezone-naive, and nothing here depends on the session time zone. Dates are treated as midnight.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spellwork.functions.columns import ColumnOrName, all_of, as_column

TimeLike = Column | str | date

SECONDS_PER_DAY = 86_400
# The average Gregorian month, 30.436875 days: day 365 falls within twelve months and day 366 does not.
SECONDS_PER_MONTH = 2_629_746

# Years outside this range are data entry errors. Events with an unparseable date get the sentinel date.
FIRST_YEAR, LAST_YEAR = 1678, 2261
INVALID_DATE_SENTINEL = date(1900, 1, 1)

SEASONS = ("Winter", "Spring", "Summer", "Autumn")

_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_MONTH_PATTERN = r"\A[0-9]{4}-[0-9]{2}"
_MONTHS_TO_A_SHORT_FEBRUARY = 24


def as_timestamp_ntz(value: TimeLike) -> Column:
    """Cast a column, column name, date or datetime to ``timestamp_ntz``."""
    if isinstance(value, date):
        value = F.lit(value.isoformat())
    return as_column(value).cast("timestamp_ntz")


def start_of_day(day: date) -> datetime:
    """Convert a date to a datetime at midnight, so that fractional days can be added."""
    return datetime(day.year, day.month, day.day)


def in_time_range(
    value: TimeLike, start: TimeLike | None = None, end: TimeLike | None = None
) -> Column:
    """Check whether ``start <= value < end``. Both bounds are optional."""
    timestamp = as_timestamp_ntz(value)
    conditions = [] if start is None else [timestamp >= as_timestamp_ntz(start)]
    return all_of(
        conditions if end is None else [*conditions, timestamp < as_timestamp_ntz(end)]
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``; null if invalid or the year is out of range."""
    text = as_column(text)
    in_year_range = (text >= str(FIRST_YEAR)) & (text < str(LAST_YEAR + 1))
    return F.when(
        in_year_range & text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz")
    )


def normalize_date(text: ColumnOrName) -> Column:
    """Parse an event date: null for an empty string, ``INVALID_DATE_SENTINEL`` for null or unparseable input."""
    text = as_column(text)
    return F.when(
        ~text.eqNullSafe(""),
        F.coalesce(parse_timestamp(text).cast("date"), F.lit(INVALID_DATE_SENTINEL)),
    )


def seconds_between(start: TimeLike, end: TimeLike) -> Column:
    """Return whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_timestamp_ntz(end) - as_timestamp_ntz(start)).cast("long")


def whole_days(start: TimeLike, end: TimeLike) -> Column:
    """Return elapsed days, rounded down."""
    return F.floor(seconds_between(start, end) / SECONDS_PER_DAY)


def month_index(timestamp: TimeLike) -> Column:
    """Return ``year * 12 + month``, so that consecutive months differ by one."""
    timestamp = as_column(timestamp)
    return F.year(timestamp) * 12 + F.month(timestamp)


def average_months(start: TimeLike, end: TimeLike) -> Column:
    """Return elapsed time in fractional average-length months. Used for labels and splits."""
    return seconds_between(start, end) / SECONDS_PER_MONTH


def blocks_of_30(start: TimeLike, end: TimeLike) -> Column:
    """Return elapsed time in 30-day periods, rounded down. Used for the spell-age feature."""
    return F.floor(seconds_between(start, end) / (30 * SECONDS_PER_DAY))


def calendar_months(start: TimeLike, end: TimeLike) -> Column:
    """Count the month boundaries between two timestamps: 31 January to 1 February counts as one."""
    return month_index(end) - month_index(start)


def calendar_span(start: TimeLike, end: TimeLike) -> Column:
    """Count the month starts from the month of ``start`` through the month after ``end``, inclusive."""
    return calendar_months(start, end) + 2


def stepped_months(start: TimeLike, end: TimeLike) -> Column:
    """Count the whole steps between two timestamps, where each step is as long as the month it starts in.

    Steps preserve the day of the month until they reach a month too short for it. That step overflows into the
    first days of the next month, and no later step can overflow, so two month differences replace a loop.
    """
    start, end = as_timestamp_ntz(start), as_timestamp_ntz(end)
    month_start = F.trunc(start.cast("date"), "month")
    short_month_steps = F.filter(
        F.sequence(F.lit(1), F.lit(_MONTHS_TO_A_SHORT_FEBRUARY)),
        lambda step: F.dayofmonth(F.last_day(F.add_months(month_start, step)))
        < F.dayofmonth(start),
    )
    overflow_step = F.when(F.dayofmonth(start) > 28, F.get(short_month_steps, 0))
    overflow_timestamp = start + F.make_dt_interval(
        F.datediff(F.add_months(month_start, overflow_step), month_start)
    )
    return (
        F.when(end < start, 0)
        .when(
            end >= overflow_timestamp,
            overflow_step + _completed_months(overflow_timestamp, end),
        )
        .when(end >= start, F.least(overflow_step - 1, _completed_months(start, end)))
    )


def _completed_months(start: Column, end: Column) -> Column:
    def seconds_into_month(timestamp: Column) -> Column:
        return seconds_between(F.trunc(timestamp.cast("date"), "month"), timestamp)

    return calendar_months(start, end) - (
        seconds_into_month(end) < seconds_into_month(start)
    ).cast("int")


def season(timestamp: ColumnOrName) -> Column:
    """Return the season name; winter is December to February."""
    return F.get(F.lit(list(SEASONS)), (F.month(timestamp) % 12 / 3).cast("int"))


def period_year(period: ColumnOrName) -> Column:
    """Extract the year from an integer yyyyMM reporting period."""
    return (as_column(period) / 100).cast("int")


def period_month(period: ColumnOrName) -> Column:
    """Extract the month from a reporting period, without validation."""
    return as_column(period) % 100


def period_index(period: ColumnOrName) -> Column:
    """Return the ``month_index`` of a reporting period, without validation."""
    return period_year(period) * 12 + period_month(period)


def valid_period_or_null(period: ColumnOrName) -> Column:
    """Return the period if its year and month are in range, otherwise null."""
    is_valid = period_year(period).between(FIRST_YEAR, LAST_YEAR) & period_month(
        period
    ).between(1, 12)
    return F.when(is_valid, as_column(period))


def period_of_text(text: ColumnOrName) -> Column:
    """Extract an unvalidated period from a string starting with ``yyyy-MM``; null for any other string."""
    text = as_column(text)
    return F.when(
        text.rlike(_MONTH_PATTERN),
        F.concat(text.substr(1, 4), text.substr(6, 2)).try_cast("int"),
    )
