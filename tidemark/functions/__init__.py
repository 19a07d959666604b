"""Column functions shared by the operators. All are built-in Spark expressions."""

from tidemark.functions.cards import mask_card
from tidemark.functions.dates import format_wire_date, parse_wire_date
from tidemark.functions.keys import epoch_millis, long_key_bytes
from tidemark.functions.matching import equals_ignore_case
from tidemark.functions.rewards import reward_key, reward_points
from tidemark.functions.text import labelled_line

__all__ = [
    "mask_card", "format_wire_date", "parse_wire_date", "epoch_millis", "long_key_bytes",
    "equals_ignore_case", "reward_key", "reward_points", "labelled_line",
]
