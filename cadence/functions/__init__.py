"""Column expressions: time conversion, text cleaning and repair, hashed keys."""

from cadence.functions.keys import NULL_TOKEN, surrogate_key
from cadence.functions.text import clean_name, repair_text

__all__ = [
    "NULL_TOKEN",
    "clean_name",
    "surrogate_key",
]
