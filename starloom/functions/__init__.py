"""Column expressions used across the warehouse: parsing, calendar, money."""

from starloom.functions.calendar import (
    Calendar, date_key, day_type, half_year, quarter_label, season,
)
from starloom.functions.money import cents, growth_percent, mean_rounded
from starloom.functions.parsing import (
    parse_decimal_text, parse_int_text, parse_long_text, parse_sale_date,
)

__all__ = [
    "Calendar", "date_key", "day_type", "half_year", "quarter_label", "season",
    "cents", "growth_percent", "mean_rounded",
    "parse_decimal_text", "parse_int_text", "parse_long_text", "parse_sale_date",
]
