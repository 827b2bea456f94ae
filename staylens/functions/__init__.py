"""Column expressions shared by the operators: parsing, dates and map projections."""

from staylens.functions.geo import CITY_BOX, in_box, mercator_x, mercator_y
from staylens.functions.parsing import (
    MISSING_TOKENS, first_number, is_decimal_text, month_name, null_missing_tokens,
    parse_iso_date, parse_numeric_price, parse_price, price_status, strip_price_text,
)

__all__ = [
    "CITY_BOX", "in_box", "mercator_x", "mercator_y", "MISSING_TOKENS", "first_number",
    "is_decimal_text", "month_name", "null_missing_tokens", "parse_iso_date",
    "parse_numeric_price", "parse_price", "price_status", "strip_price_text",
]
