"""Analytics over deduplicated reviews and the staged dimensions.

Joins between reviews and a dimension run after the reviews are
pre-aggregated per business (and month) wherever the output allows: one hot
business then contributes one row per month to the join instead of a tenth
of all reviews, so neither the shuffle nor a join task is skewed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions.numeric import round_to_half
from revlake.functions.time import month_start
from revlake.operators.dedupe import REVIEW_TIE_BREAK
from revlake.operators.rollup import monthly_rollup
from revlake.session import checkpoint_root

WHITESPACE_ONLY = r"(?U)^\s*$"


def _strip(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode-aware)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _per_business_month(deduped: DataFrame) -> DataFrame:
    """Reviews with a timestamp, pre-aggregated per business and month."""
    return (
        deduped.where(F.col("review_ts").isNotNull())
        .groupBy("business_id", month_start("review_ts").alias("review_month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("stars").alias("stars_sum"),
            F.count("stars").alias("stars_n"),
        )
    )


# -- per business ---------------------------------------------------------------


def orphan_reviews(deduped: DataFrame, business: DataFrame) -> DataFrame:
    """Reviews whose business id no staged business has (NULL ids form one row).

    Reviews are aggregated per business before the anti-join: the grouping
    key is the join key, so the result is the same and a hot business
    reaches the join as one row.
    """
    known = business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    per_business = deduped.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("review_ts").alias("first_review_ts"),
        F.max("review_ts").alias("last_review_ts"),
    )
    return per_business.join(known, "business_id", "left_anti")


def orphan_user_reviews(deduped: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews whose author no staged user has (NULL ids form one row), aggregated first."""
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    per_user = deduped.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
    )
    return per_user.join(known, "user_id", "left_anti")


def _review_counts(deduped: DataFrame) -> DataFrame:
    return deduped.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("counted"),
        F.min("review_ts").alias("first_review_ts"),
        F.max("review_ts").alias("last_review_ts"),
        F.avg("stars").alias("mean_stars"),
        F.count("stars").alias("rated"),
    )


def business_review_count_check(deduped: DataFrame, business: DataFrame) -> DataFrame:
    """Each staged business row's stated review count against the reviews the lake holds."""
    counts = _review_counts(deduped)
    joined = business.select("business_id", F.col("review_count").alias("stated_count")).join(
        counts, "business_id", "left"
    )
    counted = F.coalesce("counted", F.lit(0)).cast("bigint")
    return joined.select(
        "business_id",
        F.col("stated_count").cast("bigint").alias("stated_count"),
        counted.alias("counted"),
        (counted - F.col("stated_count")).cast("bigint").alias("difference"),
    )


def business_first_last_review(deduped: DataFrame, business: DataFrame) -> DataFrame:
    """Every staged business with its review count and first and latest review time."""
    ids = business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return ids.join(_review_counts(deduped), "business_id", "left").select(
        "business_id",
        F.coalesce("counted", F.lit(0)).cast("bigint").alias("reviews"),
        "first_review_ts",
        "last_review_ts",
    )


def business_star_reconciliation(deduped: DataFrame, business: DataFrame) -> DataFrame:
    """Stated stars against the half-star-rounded mean of the business's reviews."""
    joined = business.select("business_id", F.col("stars").alias("stated_stars")).join(
        _review_counts(deduped), "business_id", "left"
    )
    computed = round_to_half(F.col("mean_stars"))
    return joined.select(
        "business_id",
        "stated_stars",
        computed.alias("computed_stars"),
        F.coalesce("rated", F.lit(0)).cast("bigint").alias("reviews"),
        (F.col("stated_stars") == computed).alias("matches"),
    )


def rating_distribution(deduped: DataFrame) -> DataFrame:
    """Per business, reviews at each star level 1-5, other values, NULL stars and total."""
    stars = F.col("stars")
    levels = [F.count_if(stars == float(k)).alias(f"stars_{k}") for k in range(1, 6)]
    whole = stars.isin(1.0, 2.0, 3.0, 4.0, 5.0)
    return deduped.groupBy("business_id").agg(
        *levels,
        F.count_if(stars.isNotNull() & ~whole).alias("other_stars"),
        F.count_if(stars.isNull()).alias("null_stars"),
        F.count(F.lit(1)).alias("total"),
    )


def reviews_mentioning_term(deduped: DataFrame, term: str) -> DataFrame:
    """Per business, reviews whose text contains ``term`` as a whole word, ignoring case."""
    word = re.escape(term.lower())
    pattern = rf"(?U)(?<![\p{{L}}\p{{N}}]){word}(?![\p{{L}}\p{{N}}])"
    rows = deduped.where(F.col("text").isNotNull() & F.col("business_id").isNotNull()).select(
        "business_id", "stars", F.lower("text").rlike(pattern).alias("mentions")
    )
    return (
        rows.groupBy("business_id")
        .agg(
            F.count_if("mentions").alias("mentions"),
            F.count(F.lit(1)).alias("reviews"),
            F.avg(F.when(F.col("mentions"), F.col("stars"))).alias("avg_stars_mentioning"),
        )
        .where(F.col("mentions") > 0)
    )


# -- per month ------------------------------------------------------------------------


def city_monthly_ratings(deduped: DataFrame, business: DataFrame) -> DataFrame:
    """Reviews, businesses and mean rating per normalised city, state and month."""
    places = (
        business.where(F.col("business_id").isNotNull() & F.col("city").isNotNull())
        .select("business_id", F.lower(_strip(F.col("city"))).alias("city"), "state")
        .distinct()
    )
    joined = _per_business_month(deduped).join(places, "business_id", "inner")
    return joined.groupBy("city", "state", "review_month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
        (F.sum("stars_sum") / F.sum("stars_n")).alias("avg_stars"),
    )


def business_categories(business: DataFrame) -> DataFrame:
    """Distinct (business_id, category) pairs from the comma-separated category text."""
    pieces = business.where(F.col("business_id").isNotNull()).select(
        "business_id", F.explode(F.split(F.col("categories"), ",")).alias("piece")
    )
    return (
        pieces.select("business_id", _strip(F.col("piece")).alias("category"))
        .where(F.col("category") != "")
        .distinct()
    )


def category_monthly_ratings(deduped: DataFrame, business: DataFrame) -> DataFrame:
    """Reviews, businesses and mean rating per category and month; a review counts in each category."""
    joined = _per_business_month(deduped).join(business_categories(business), "business_id", "inner")
    return joined.groupBy("category", "review_month").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.count_distinct("business_id").alias("businesses"),
        (F.sum("stars_sum") / F.sum("stars_n")).alias("avg_stars"),
    )


def business_rating_trend(deduped: DataFrame) -> DataFrame:
    """Each business month's mean rating against the business's previous month with reviews."""
    rollup = monthly_rollup(deduped).where(
        F.col("business_id").isNotNull() & F.col("review_month").isNotNull()
    )
    w = Window.partitionBy("business_id").orderBy("review_month")
    return rollup.select(
        "business_id",
        "review_month",
        "avg_stars",
        F.lag("review_month").over(w).alias("prev_month"),
        F.lag("avg_stars").over(w).alias("prev_avg_stars"),
    ).withColumn("change", F.col("avg_stars") - F.col("prev_avg_stars"))


def top_businesses_per_month(deduped: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-reviewed businesses of each month, ties by business id."""
    counts = (
        deduped.where(F.col("business_id").isNotNull() & F.col("review_ts").isNotNull())
        .groupBy(month_start("review_ts").alias("review_month"), "business_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    w = Window.partitionBy("review_month").orderBy(F.col("reviews").desc(), F.col("business_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("review_month", F.col("rank").cast("int").alias("rank"), "business_id", "reviews")
    )


def rolling_three_month_ratings(deduped: DataFrame) -> DataFrame:
    """Per business month: reviews and mean rating over that month and the two before it."""
    monthly = _per_business_month(deduped.where(F.col("business_id").isNotNull()))
    index = F.year("review_month") * 12 + F.month("review_month")
    w = Window.partitionBy("business_id").orderBy(index).rangeBetween(-2, 0)
    return monthly.select(
        "business_id",
        "review_month",
        F.sum("n").over(w).cast("bigint").alias("reviews_3m"),
        (F.sum("stars_sum").over(w) / F.sum("stars_n").over(w)).alias("avg_stars_3m"),
    )


def new_vs_returning_reviewers(deduped: DataFrame) -> DataFrame:
    """Per month: active reviewers, those reviewing for the first time, the rest, and reviews."""
    rows = deduped.where(F.col("user_id").isNotNull() & F.col("review_ts").isNotNull()).select(
        "user_id", month_start("review_ts").alias("review_month")
    )
    per_user_month = rows.groupBy("user_id", "review_month").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("review_month").over(Window.partitionBy("user_id"))
    flagged = per_user_month.withColumn("is_new", F.col("review_month") == first)
    return flagged.groupBy("review_month").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("is_new").alias("new_users"),
        F.count_if(~F.col("is_new")).alias("returning_users"),
        F.sum("n").cast("bigint").alias("reviews"),
    )


def review_weekday_hour_activity(deduped: DataFrame) -> DataFrame:
    """Reviews and mean rating per ISO weekday (1 = Monday) and hour of the day."""
    return (
        deduped.where(F.col("review_ts").isNotNull())
        .groupBy(
            (F.weekday("review_ts") + 1).cast("int").alias("weekday"),
            F.hour("review_ts").cast("int").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_stars"))
    )


def review_length_by_stars(deduped: DataFrame) -> DataFrame:
    """Text length statistics (Unicode code points) per star value, NULL stars as one row."""
    rows = deduped.where(F.col("text").isNotNull()).select(
        "stars", F.char_length("text").alias("len"), F.col("text").rlike(WHITESPACE_ONLY).alias("empty")
    )
    return rows.groupBy("stars").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("len").alias("avg_length"),
        F.max("len").cast("int").alias("max_length"),
        F.count_if("empty").alias("empty_texts"),
    )


# -- per review id ----------------------------------------------------------------------


def review_version_history(stg: DataFrame) -> DataFrame:
    """Per review id: versions, versions without a time, time and rating spans, distinct texts.

    Distinct texts are counted on SHA-256 digests, so the shuffle carries 64
    characters per version instead of the review text.
    """
    return (
        stg.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("review_ts").isNull()).alias("null_ts_versions"),
            F.min("review_ts").alias("first_ts"),
            F.max("review_ts").alias("last_ts"),
            F.min("stars").alias("min_stars"),
            F.max("stars").alias("max_stars"),
            F.count_distinct(F.sha2(F.col("text"), 256)).alias("distinct_texts"),
        )
    )


def review_id_conflicts(stg: DataFrame) -> DataFrame:
    """Review ids whose versions disagree on business or author (NULL against a value counts).

    Smallest and largest values find the conflicts in one pass; distinct values are
    counted only for the few ids that have one.
    """
    ids = stg.where(F.col("review_id").isNotNull()).select("review_id", "business_id", "user_id")

    def disagrees(column: str):
        mixed = (F.count(column) > 0) & (F.count(column) < F.count(F.lit(1)))
        return F.coalesce(F.min(column) != F.max(column), F.lit(False)) | mixed

    conflicting = (
        ids.groupBy("review_id")
        .agg((disagrees("business_id") | disagrees("user_id")).alias("conflict"))
        .where("conflict")
    )
    return (
        ids.join(conflicting, "review_id", "left_semi")
        .groupBy("review_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("business_id").alias("business_ids"),
            F.count_distinct("user_id").alias("user_ids"),
        )
    )


def edited_reviews(stg: DataFrame) -> DataFrame:
    """Reviews whose latest version changed the rating of the earliest version.

    Both versions come from one aggregation, so every line is parsed once.  Versions
    that tie up to ``text`` have the same stars, so it takes no part.
    """
    order = ["review_ts", *[c for c in REVIEW_TIE_BREAK if c in stg.columns and c != "text"]]
    # NULLs are last in both orders: the least when looking for the latest, the greatest for the earliest.
    latest = F.max(F.struct(*order))
    first = F.min(F.struct(*[x for c in order for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))
    both = (
        stg.where(F.col("review_id").isNotNull() & F.col("review_ts").isNotNull())
        .groupBy("review_id")
        .agg(first.alias("first"), latest.alias("latest"))
        .select(
            "review_id",
            F.col("first.review_ts").alias("first_ts"),
            F.col("first.stars").alias("first_stars"),
            F.col("latest.review_ts").alias("latest_ts"),
            F.col("latest.stars").alias("latest_stars"),
        )
    )
    return both.where(
        F.col("first_stars").isNotNull()
        & F.col("latest_stars").isNotNull()
        & (F.col("first_stars") != F.col("latest_stars"))
    ).select(
        "review_id",
        "first_ts",
        "first_stars",
        "latest_ts",
        "latest_stars",
        (F.col("latest_stars") - F.col("first_stars")).alias("delta"),
    )


# -- approximate and sampled ---------------------------------------------------------------


def approx_distinct_reviewers(deduped: DataFrame, lg_buckets: int = 12) -> DataFrame:
    """Reviews (exact) and distinct reviewers (HyperLogLog sketch) per business and year.

    A sketch starts small and grows with its group, up to ``2 ** lg_buckets`` buckets.
    """
    return (
        deduped.where(F.col("business_id").isNotNull() & F.col("review_year").isNotNull())
        .groupBy("business_id", "review_year")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_buckets)).alias("approx_users"),
        )
    )


def approx_text_length_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of text length per year (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9, 0.99], accuracy)
    return (
        deduped.where(F.col("text").isNotNull() & F.col("review_year").isNotNull())
        .groupBy("review_year")
        .agg(F.count(F.lit(1)).alias("reviews"), q.alias("q"))
        .select(
            "review_year",
            "reviews",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def heavy_hitters(rows: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their counts and shares.

    Counts are exact: partial aggregation before the shuffle means each task
    sends one row per distinct key it saw, and the total is a single scalar.
    """
    keyed = rows.where(F.col(key).isNotNull())
    total = keyed.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    if not total:
        return keyed.sparkSession.createDataFrame([], f"{key} string, est_lines bigint, share double")
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(share * total)).select(
        key,
        F.col("est_lines").cast("bigint").alias("est_lines"),
        (F.col("est_lines") / F.lit(float(total))).alias("share"),
    )


def sample_by_key_hash(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision is a hash of the row's key and the seed, so the same input
    and seed give the same rows however the data is partitioned.
    """
    bucket = F.abs(F.xxhash64(F.col(key), F.lit(seed))) % F.lit(1_000_000_007)
    return df.where(bucket < F.lit(int(fraction * 1_000_000_007)))


def table_drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Business months whose values differ between two builds of the monthly table.

    Each side is reduced to the sorted distinct value tuples per key
    (attributes ignored, NULLs equal), compared as JSON text.
    """
    values = ["review_cnt", "avg_stars", "useful_votes", "funny_votes", "cool_votes"]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("business_id", "review_month").agg(
            F.to_json(F.array_sort(F.collect_set(F.struct(*values)))).alias(f"{tag}_values"),
            F.max("review_cnt").alias(f"{tag}_cnt"),
        )

    a, b = side(incremental, "incremental"), side(full, "full")
    joined = a.join(
        b,
        (a.business_id.eqNullSafe(b.business_id)) & (a.review_month.eqNullSafe(b.review_month)),
        "full_outer",
    ).select(
        F.coalesce(a.business_id, b.business_id).alias("business_id"),
        F.coalesce(a.review_month, b.review_month).alias("review_month"),
        F.col("incremental_values"),
        F.col("full_values"),
        F.col("incremental_cnt"),
        F.col("full_cnt"),
    )
    status = (
        F.when(F.col("full_values").isNull(), "only_incremental")
        .when(F.col("incremental_values").isNull(), "only_full")
        .when(F.col("incremental_values") != F.col("full_values"), "different")
    )
    return joined.select(
        "business_id",
        "review_month",
        status.alias("status"),
        F.col("incremental_cnt").cast("bigint").alias("incremental_cnt"),
        F.col("full_cnt").cast("bigint").alias("full_cnt"),
    ).where(F.col("status").isNotNull())


def businesses_reviewed_together(reviews: DataFrame, most: int = 10) -> DataFrame:
    """Per business, the ``most`` others whose reviewers overlap most with its own.

    The similarity is the share of common reviewers among the reviewers of either.
    Pairs are counted once, in one direction, and mirrored after aggregation.  There are
    far more of them than businesses, so they hold numbers instead of business ids.
    """
    checkpoint_root(reviews.sparkSession)
    pairs = reviews.select("user_id", "business_id").dropna().distinct().checkpoint()
    reviewers = (
        pairs.groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviewers"))
        .withColumn("a", F.monotonically_increasing_id())
        .checkpoint()
    )
    numbered = pairs.join(reviewers, "business_id").select("user_id", "a")
    shared = (
        numbered.join(numbered.withColumnRenamed("a", "b"), "user_id")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared_reviewers"))
        .join(reviewers, "a")
        .join(reviewers.toDF("other_business_id", "other_reviewers", "b"), "b")
        .withColumn(
            "similarity",
            F.col("shared_reviewers")
            / (F.col("reviewers") + F.col("other_reviewers") - F.col("shared_reviewers")),
        )
    )
    sides = F.array(
        F.struct(F.col("business_id").alias("a"), F.col("other_business_id").alias("b")),
        F.struct(F.col("other_business_id").alias("a"), F.col("business_id").alias("b")),
    )
    related = shared.select(F.explode(sides).alias("pair"), "shared_reviewers", "similarity").select(
        F.col("pair.a").alias("business_id"),
        F.col("pair.b").alias("other_business_id"),
        "shared_reviewers",
        "similarity",
    )
    order = Window.partitionBy("business_id").orderBy(
        F.desc("similarity"), F.desc("shared_reviewers"), "other_business_id"
    )
    return (
        related.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= most)
        .select("business_id", "rank", "other_business_id", "shared_reviewers", "similarity")
    )
