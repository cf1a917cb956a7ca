"""Calendar helpers for wall-clock (TIMESTAMP_NTZ) times. None of them depends on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    dayofweek,
    hour,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from tillhouse.schemas import TIMESTAMP_NTZ

# The months of each season.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}
# The `dayofweek` values for Sunday and Saturday.
WEEKEND_DAYS = (1, 7)
SECONDS_PER_DAY = 86_400


def month_label(time: Column | str) -> Column:
    """Format the month as 'yyyy-MM'."""
    return date_format(to_date(time), "yyyy-MM")


def shift_month(label: str, months: int) -> str:
    """Add `months` to a label in `month_label` format."""
    year, month = map(int, label.rsplit("-", 1))
    year, month = divmod(year * 12 + month - 1 + months, 12)
    return f"{year:04d}-{month + 1:02d}"


def year_label(time: Column | str) -> Column:
    """Format the year as a four-digit string."""
    return date_format(to_date(time), "yyyy")


def month_index(time: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return F.year(time) * 12 + F.month(time) - 1


def day_type(time: Column | str) -> Column:
    """Classify the day as 'Weekend' or 'Weekday'."""
    return when(dayofweek(time).isin(*WEEKEND_DAYS), "Weekend").otherwise("Weekday")


def season(time: Column | str) -> Column:
    """Map the month to 'Winter', 'Spring', 'Summer' or 'Fall'."""
    return coalesce(
        *(when(F.month(time).isin(*months), name) for name, months in SEASONS.items())
    )


def half_year(time: Column | str) -> Column:
    """Return 'H1' for January to June, otherwise 'H2'."""
    return when(F.month(time).between(1, 6), "H1").otherwise("H2")


def hour_start(time: Column | str) -> Column:
    """Truncate to the hour. `date_trunc` would shift hours that fall in the session time zone's DST gap."""
    return to_date(time).cast(TIMESTAMP_NTZ) + make_dt_interval(hours=hour(time))


def midnight(day: date) -> Column:
    """Return the start of `day` as a TIMESTAMP_NTZ literal."""
    return lit(day.isoformat()).cast(TIMESTAMP_NTZ)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from `start` to `end`, with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def seconds_since_year_one(time: Column) -> Column:
    """Return the whole wall-clock seconds since the start of year 1."""
    return (time - midnight(date.min)).cast("long")
