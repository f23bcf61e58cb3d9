"""Column expressions for cleaning raw feed text: dates, money, ages, months.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from tillroll.functions.dates import (
    age_in_years, month_end, month_label, parse_date_layouts, parse_mdy,
    date_layout_name,
)
from tillroll.functions.money import (
    MONEY_LIMIT, is_plain_decimal, money_lenient, money_lenient_text,
    money_strict, money_strict_ok,
)

__all__ = [
    "age_in_years", "month_end", "month_label", "parse_date_layouts", "parse_mdy",
    "date_layout_name", "MONEY_LIMIT", "is_plain_decimal", "money_lenient",
    "money_lenient_text", "money_strict", "money_strict_ok",
]
