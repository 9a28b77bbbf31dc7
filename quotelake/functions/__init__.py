"""Column expressions shared by the operators."""

from quotelake.functions.clock import exchange_day, seconds_of_day
from quotelake.functions.numbers import (
    parse_integer,
    parse_number,
    percent_change,
    round_half_even,
    round_scaled_half_even,
    shortest_label,
)

__all__ = [
    "exchange_day",
    "seconds_of_day",
    "parse_integer",
    "parse_number",
    "percent_change",
    "round_half_even",
    "round_scaled_half_even",
    "shortest_label",
]
