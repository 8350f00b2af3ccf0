"""Scalar column expressions: all JVM-side, usable inside whole-stage codegen."""

from shiftcast.functions.calendar import calendar_columns, week_start
from shiftcast.functions.json_flags import json_truthy
from shiftcast.functions.text import (
    city_key, city_slug, clean_place_name, is_numeric_text, leading_year, lenient_int,
    parse_amount, parse_iso_date, strip_ws,
)
from shiftcast.functions.time import micros_between, utc_day

__all__ = [
    "calendar_columns", "week_start", "json_truthy", "city_key", "city_slug",
    "clean_place_name", "is_numeric_text", "leading_year", "lenient_int", "parse_amount",
    "parse_iso_date", "strip_ws", "micros_between", "utc_day",
]
