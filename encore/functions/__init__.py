"""Column-level helpers shared by the operators."""

from encore.functions.hashing import hash_fraction, hex_prefix_fraction
from encore.functions.ordinals import dense_positions, ordered_positions
from encore.functions.ranking import bounded_broadcast, top_n, top_n_per_group
from encore.functions.text import UNICODE_BLANKS, first_chars, strip_blanks

__all__ = [
    "UNICODE_BLANKS",
    "bounded_broadcast",
    "dense_positions",
    "first_chars",
    "ordered_positions",
    "hash_fraction",
    "hex_prefix_fraction",
    "strip_blanks",
    "top_n",
    "top_n_per_group",
]
