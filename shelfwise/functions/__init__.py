"""Column expressions shared by the operators."""

from shelfwise.functions.dates import day_first_date, mixed_day_first_date
from shelfwise.functions.ids import pad_id
from shelfwise.functions.numbers import (
    NULL_TOKENS,
    decimal_comma_number,
    finite_number,
    is_null_token,
    ledger_round,
    money_round,
    python_float_text,
)
from shelfwise.functions.ordering import asc_key, desc_date_key, desc_key, first_by

__all__ = [
    "NULL_TOKENS",
    "asc_key",
    "day_first_date",
    "decimal_comma_number",
    "desc_date_key",
    "desc_key",
    "finite_number",
    "first_by",
    "is_null_token",
    "ledger_round",
    "mixed_day_first_date",
    "money_round",
    "pad_id",
    "python_float_text",
]
