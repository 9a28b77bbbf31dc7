"""Exchange-clock expressions over epoch seconds.

Quote times are Unix seconds; trading days and session hours are read on the
exchange clock, UTC+8 for the Shanghai and Shenzhen markets. The results do
not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The exchange clock: fixed UTC+8.
EXCHANGE_TZ = "+08:00"
_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_seconds(tz: str) -> int:
    """Seconds that a fixed offset such as ``+08:00`` is ahead of UTC."""
    hours, minutes = tz[1:].split(":")
    return (int(hours) * 3600 + int(minutes) * 60) * (-1 if tz[0] == "-" else 1)


def exchange_day(epoch_s: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """The calendar date of an epoch second on the exchange clock.

    Null only beyond the dates that Spark can hold, some five million years.
    """
    e, rest = _col(epoch_s), F.pmod(_col(epoch_s), F.lit(_DAY))
    days = F.call_function("div", e, F.lit(_DAY)) - F.when((e < 0) & (rest > 0), 1).otherwise(0)
    local = rest + offset_seconds(tz)
    days += F.when(local >= _DAY, 1).when(local < 0, -1).otherwise(0)
    return F.date_from_unix_date(days.try_cast("int"))


def seconds_of_day(epoch_s: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Seconds since local midnight on the exchange clock (0 to 86399)."""
    return F.pmod(F.pmod(_col(epoch_s), F.lit(_DAY)) + offset_seconds(tz), F.lit(_DAY))


def clock_seconds(hh: int, mm: int, ss: int = 0) -> int:
    return hh * 3600 + mm * 60 + ss
