"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

``date_trunc`` and ``unix_micros`` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, pmod

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def epoch_micros(col_name: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return expr(
        f"(`{col_name}` - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND"
    )


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing ``micros``, with 0 at the epoch."""
    period_length = lit(period_micros)
    return call_function("div", micros - pmod(micros, period_length), period_length)


def hour_start(col_name: str) -> Column:
    """Truncate a timestamp column to the hour."""
    midnight = f"CAST(CAST(`{col_name}` AS DATE) AS TIMESTAMP_NTZ)"
    return expr(f"{midnight} + make_dt_interval(0, hour(`{col_name}`))")


def week_start(col_name: str) -> Column:
    """Return the date of the Monday on or before the timestamp in ``col_name``."""
    date_expr = f"CAST(`{col_name}` AS DATE)"
    return expr(f"date_sub({date_expr}, weekday({date_expr}))")
