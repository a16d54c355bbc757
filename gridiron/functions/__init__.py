"""Column expressions shared by the operators."""

from gridiron.functions.numbers import (
    NUMBER_PATTERN,
    cell_class,
    stat_double,
    stat_doubles,
    stat_int,
    stat_text,
    zero_filled,
)

__all__ = [
    "NUMBER_PATTERN",
    "cell_class",
    "stat_double",
    "stat_doubles",
    "stat_int",
    "stat_text",
    "zero_filled",
]
