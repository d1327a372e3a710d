"""Sentiment bands and the 0/1 flags derived from them.

The publisher names five bands.  The analysis cuts the 0-100 score at its own
thresholds (below 25, 45, 55 and 75), which differ slightly from the
publisher's, so a band recomputed from a score may disagree with the published
one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five band names, from most fearful to most greedy.
BANDS = ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]

# Upper bounds (exclusive) of the analysis bands on the score, in band order;
# scores of 75 and above are Extreme Greed.
ANALYSIS_CUTS = [25, 45, 55, 75]

# Column name of the 0/1 flag for each band.
BAND_FLAG_COLUMNS = {
    "Extreme Fear": "is_extreme_fear",
    "Fear": "is_fear",
    "Neutral": "is_neutral",
    "Greed": "is_greed",
    "Extreme Greed": "is_extreme_greed",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def analysis_band(score: Column | str) -> Column:
    """Band of a score by the analysis thresholds; a null score stays null."""
    s = _col(score)
    expr = F.when(s.isNull(), F.lit(None).cast("string"))
    for name, cut in zip(BANDS, ANALYSIS_CUTS):
        expr = expr.when(s < cut, F.lit(name))
    return expr.otherwise(F.lit(BANDS[-1]))


def band_flags(classification: Column | str) -> dict[str, Column]:
    """Five 0/1 flags from a published band name, compared exactly."""
    c = _col(classification)
    return {
        flag: F.coalesce((c == F.lit(band)).cast("int"), F.lit(0))
        for band, flag in BAND_FLAG_COLUMNS.items()
    }


def score_flags(score: Column | str) -> dict[str, Column]:
    """Four 0/1 flags from a score, as a what-if form derives them.

    Half-open ranges: extreme fear below 25, fear 25 to below 45, greed 55 to
    below 75, extreme greed 75 and above.  Scores from 45 to below 55 set none.
    """
    s = _col(score)

    def flag(cond: Column) -> Column:
        return F.coalesce(cond.cast("int"), F.lit(0))

    return {
        "is_extreme_fear": flag(s < 25),
        "is_fear": flag((s >= 25) & (s < 45)),
        "is_greed": flag((s >= 55) & (s < 75)),
        "is_extreme_greed": flag(s >= 75),
    }
