"""Date arithmetic on DATE and TIMESTAMP_NTZ columns, passed by name.

Spark's `date_trunc`, `date_format`, `unix_timestamp` and `timestampdiff` convert their input to the
session time zone, which shifts times near a DST transition. These helpers avoid that conversion.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_NAMES = "January February March April May June July August September October November December"
_DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"


def date_key(col_name: str) -> Column:
    """Return the date as an integer key in yyyymmdd format."""
    return F.expr(
        f"year({col_name}) * 10000 + month({col_name}) * 100 + day({col_name})"
    )


def month_start(col_name: str) -> Column:
    """Return the first day of the month."""
    return F.expr(f"trunc(date({col_name}), 'month')")


def month_label(col_name: str) -> Column:
    """Format the year and month as a string, such as ``2024-07``."""
    return F.expr(f"format_string('%04d-%02d', year({col_name}), month({col_name}))")


def month_name(col_name: str) -> Column:
    """Return the full English name of the month."""
    return F.expr(f"element_at(split('{_MONTH_NAMES}', ' '), month({col_name}))")


def day_name(col_name: str) -> Column:
    """Return the full English name of the weekday."""
    return F.expr(f"element_at(split('{_DAY_NAMES}', ' '), dayofweek({col_name}))")


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"CAST(date({col_name}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({col_name}))"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp}'")


def in_date_range(col_name: str, start: date, end: date) -> Column:
    """Check whether a timestamp is in an inclusive date range, using a predicate that allows row group pruning."""
    return F.expr(
        f"{col_name} >= TIMESTAMP_NTZ '{start}' AND {col_name} <= TIMESTAMP_NTZ '{end} 23:59:59.999999'"
    )


def get_month_bounds(day: date) -> tuple[date, date]:
    """Return the first and last day of the month containing `day`."""
    first_day = day.replace(day=1)
    return first_day, (first_day + timedelta(days=31)).replace(day=1) - timedelta(
        days=1
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return `end_col` minus `start_col` after truncating both to whole seconds, so 00.9 to 01.1 gives 1."""
    origin = f"TIMESTAMP_NTZ '{datetime.min}'"
    return F.expr(
        f"CAST({end_col} - {origin} AS BIGINT) - CAST({start_col} - {origin} AS BIGINT)"
    )
