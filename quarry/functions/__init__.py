"""Column expressions used across the jobs."""

from quarry.functions.columns import (date_part, flatten_struct, format_stats, pack_fields,
                                      ratio_metrics, unpack_field)
from quarry.functions.text import (mean_word_length, median_word_length, normalized_tokens,
                                   split_words, word_lengths, year_at_position, year_in_text)

__all__ = [
    "date_part", "flatten_struct", "format_stats", "pack_fields", "ratio_metrics", "unpack_field",
    "mean_word_length", "median_word_length", "normalized_tokens", "split_words", "word_lengths",
    "year_at_position", "year_in_text",
]
