"""Column-level helpers: time parsing, rounding, bands and statistics.

All of them return native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from moodlens.functions.bands import (
    BANDS,
    analysis_band,
    band_flags,
    score_flags,
)
from moodlens.functions.stats import pearson, student_t_two_sided_p
from moodlens.functions.timeparse import (
    is_blank,
    is_padded_time,
    parse_day_first_time,
)

__all__ = [
    "BANDS",
    "analysis_band",
    "band_flags",
    "score_flags",
    "pearson",
    "student_t_two_sided_p",
    "is_blank",
    "is_padded_time",
    "parse_day_first_time",
]
