"""Column expressions shared by the operators."""

from lexirank.functions.text import (
    CONTROL_CHARS,
    java_split,
    physical_lines,
    trim_controls,
)
from lexirank.functions.titles import title_hash32, title_key
from lexirank.functions.ranks import rank_order_key, rank_ordering

__all__ = [
    "CONTROL_CHARS",
    "java_split",
    "physical_lines",
    "trim_controls",
    "title_hash32",
    "title_key",
    "rank_order_key",
    "rank_ordering",
]
