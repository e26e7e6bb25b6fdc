"""Keep one row per key: the latest version under a total order.

``row_number() = 1`` over a window lets Catalyst plan a partial top-1
(``WindowGroupLimit``) before the shuffle, so each input partition sends at
most one row per key; a key with many versions, including the NULL key, is
reduced map-side and never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Tie-break after the timestamp, each descending with NULLs last.  ``text``
# comes last and is only needed when the output carries it.
REVIEW_TIE_BREAK = ["business_id", "user_id", "stars", "useful", "funny", "cool", "text"]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """One row per distinct key (NULL keys form one group): the first row under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def review_order(columns: Sequence[str], descending: bool = True) -> list[Column]:
    """Latest-version order: review_ts, then the tie-break columns present in ``columns``."""
    names = ["review_ts"] + [c for c in REVIEW_TIE_BREAK if c in columns]
    if descending:
        return [F.col(c).desc_nulls_last() for c in names]
    return [F.col(c).asc_nulls_last() for c in names]


def dedupe_latest(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """Latest version of every review id; NULL ``review_ts`` ranks last.

    Ties on the timestamp break by business_id, user_id, stars, useful, funny,
    cool and text, each descending with NULLs last, so the result does not
    depend on input order.  Columns not in the input are left out of the
    order, which lets a caller that does not need ``text`` avoid reading it.
    """
    return latest_per_key(reviews, [key], review_order(reviews.columns))


def earliest_per_key(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """Earliest version of every review id, ties ascending with NULLs last."""
    return latest_per_key(reviews, [key], review_order(reviews.columns, descending=False))
