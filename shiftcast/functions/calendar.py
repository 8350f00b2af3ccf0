"""Calendar parts and their cyclical encodings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Periods of the cyclical encodings: weekday, ISO week, month.
DOW_PERIOD = 7
WEEK_PERIOD = 52
MONTH_PERIOD = 12


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "week")


def calendar_columns(d: Column | str = "date") -> dict[str, Column]:
    """Weekday (Monday 0), ISO week, month and the sine/cosine encodings of each."""
    c = F.col(d) if isinstance(d, str) else d
    dow = F.weekday(c)
    woy = F.weekofyear(c)
    mon = F.month(c)
    two_pi = 2.0 * math.pi
    return {
        "day_of_week": dow,
        "week_of_year": woy,
        "month": mon,
        "dow_sin": F.sin(two_pi * dow / DOW_PERIOD),
        "dow_cos": F.cos(two_pi * dow / DOW_PERIOD),
        "woy_sin": F.sin(two_pi * woy / WEEK_PERIOD),
        "woy_cos": F.cos(two_pi * woy / WEEK_PERIOD),
        "mon_sin": F.sin(two_pi * mon / MONTH_PERIOD),
        "mon_cos": F.cos(two_pi * mon / MONTH_PERIOD),
    }
