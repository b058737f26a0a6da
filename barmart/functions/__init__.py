"""Column expressions shared by the operators."""

from barmart.functions.columns import (
    ascii_trim,
    nan_to_null,
    non_blank_ticker,
    parse_trade_date,
    ratio_minus_one,
    safe_divide,
    split_ticker_list,
    strict_date,
    utc_date,
)

__all__ = [
    "ascii_trim",
    "nan_to_null",
    "non_blank_ticker",
    "parse_trade_date",
    "ratio_minus_one",
    "safe_divide",
    "split_ticker_list",
    "strict_date",
    "utc_date",
]
