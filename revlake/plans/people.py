"""User-side analytics: friend graph, elite years, cohorts and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions.json_lines import json_string
from revlake.operators.graph import connected_components, pagerank


def _strip(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def user_friend_edges(user_objects: DataFrame) -> DataFrame:
    """Distinct directed (user_id, friend_id) pairs from the comma-separated friends text.

    Pieces are trimmed; empty pieces, the literal ``None`` and self pairs are dropped.
    """
    users = user_objects.select(
        json_string("obj", "user_id").alias("user_id"), json_string("obj", "friends").alias("friends")
    ).where(F.col("user_id").isNotNull())
    pieces = users.select("user_id", F.explode(F.split("friends", ",")).alias("piece"))
    return (
        pieces.select("user_id", _strip(F.col("piece")).alias("friend_id"))
        .where(
            (F.col("friend_id") != "")
            & (F.col("friend_id") != "None")
            & (F.col("friend_id") != F.col("user_id"))
        )
        .distinct()
    )


def _graph(users: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    nodes = users.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    sources = nodes.select(F.col("id").alias("user_id"))
    targets = nodes.select(F.col("id").alias("friend_id"))
    graph_edges = (
        edges.join(sources, "user_id", "left_semi")
        .join(targets, "friend_id", "left_semi")
        .select(F.col("user_id").alias("src"), F.col("friend_id").alias("dst"))
    )
    return nodes, graph_edges


def friend_graph_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of the undirected friend graph over staged users."""
    nodes, graph_edges = _graph(users, edges)
    comp = connected_components(nodes, graph_edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("user_id"),
        F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint").alias("component_size"),
    )


def user_influence_rank(users: DataFrame, edges: DataFrame) -> DataFrame:
    """PageRank of staged users over the directed friend graph (damping 0.85)."""
    nodes, graph_edges = _graph(users, edges)
    return pagerank(nodes, graph_edges).select(F.col("id").alias("user_id"), "rank")


def elite_users_per_year(user_objects: DataFrame) -> DataFrame:
    """Distinct users holding elite status per year, from the comma-separated elite text.

    Adjacent pieces ``20`` and ``20`` stand for 2020; other pieces must be
    four-digit years.
    """
    users = user_objects.select(
        json_string("obj", "user_id").alias("user_id"), json_string("obj", "elite").alias("elite")
    ).where(F.col("user_id").isNotNull())
    joined = F.regexp_replace(
        F.col("elite"), r"(^|,)\s*20\s*,\s*20\s*(?=,|$)", "$12020"
    )
    years = users.select("user_id", F.explode(F.split(joined, ",")).alias("piece")).select(
        "user_id", _strip(F.col("piece")).alias("piece")
    )
    return (
        years.where(F.col("piece").rlike(r"^[0-9]{4}$"))
        .groupBy(F.col("piece").cast("int").alias("year"))
        .agg(F.count_distinct("user_id").alias("elite_users"))
    )


def reviewer_cohorts(users: DataFrame, deduped: DataFrame) -> DataFrame:
    """Per sign-up year: staged users, those who reviewed, and their reviews."""
    cohort = F.substring("member_since", 1, 4)
    per_user = (
        users.where(F.col("user_id").isNotNull())
        .select(
            "user_id",
            F.when(cohort.rlike(r"^[0-9]{4}$"), cohort.cast("int")).alias("cohort_year"),
        )
        .groupBy("user_id")
        .agg(F.min("cohort_year").alias("cohort_year"))
    )
    written = (
        deduped.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    joined = per_user.join(written, "user_id", "left")
    return joined.groupBy("cohort_year").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("reviews").isNotNull()).alias("reviewing_users"),
        F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
    )


def user_activity_summary(deduped: DataFrame, users: DataFrame) -> DataFrame:
    """Per reviewing user: reviews, businesses, mean rating, activity span, stated count."""
    activity = (
        deduped.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
            F.avg("stars").alias("avg_stars"),
            F.min("review_ts").alias("first_review_ts"),
            F.max("review_ts").alias("last_review_ts"),
        )
    )
    stated = users.groupBy("user_id").agg(F.max("review_count").alias("stated_review_count"))
    return activity.join(stated, "user_id", "left").select(
        "user_id",
        "reviews",
        "businesses",
        "avg_stars",
        "first_review_ts",
        "last_review_ts",
        F.col("stated_review_count").cast("bigint").alias("stated_review_count"),
    )


def duplicate_rows_report(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys on two or more rows, with the columns whose values disagree among them.

    A column disagrees when its non-NULL values are not all equal, or when
    NULL and non-NULL values mix.  Column names are listed in the given order.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(
            (
                (F.min(c) != F.max(c))
                | ((F.count_if(F.col(c).isNull()) > 0) & (F.count(F.col(c)) > 0))
            ).alias(f"_diff_{c}")
        )
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).where(F.col("rows") >= 2)
    names = F.concat_ws(",", *[F.when(F.col(f"_diff_{c}"), F.lit(c)) for c in columns])
    return grouped.select(key, F.col("rows").cast("bigint").alias("rows"), names.alias("differing_fields"))


def business_open_hours(business_objects: DataFrame) -> DataFrame:
    """One row per business, weekday and opening span, with minutes open.

    Entries must read ``H:M-H:M``; a span that does not close after it opens
    runs past midnight (plus 1440 minutes).
    """
    hours = business_objects.select(
        json_string("obj", "business_id").alias("business_id"),
        F.try_variant_get("obj", "$.hours", "map<string,string>").alias("hours"),
    ).where(F.col("business_id").isNotNull() & F.col("hours").isNotNull())
    entries = hours.select("business_id", F.explode("hours").alias("day", "span"))
    pattern = r"^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$"
    parts = entries.where(F.col("span").rlike(pattern)).select(
        "business_id",
        "day",
        *[F.regexp_extract("span", pattern, i).cast("int").alias(n) for i, n in
          [(1, "oh"), (2, "om"), (3, "ch"), (4, "cm")]],
    )
    opens = F.format_string("%02d:%02d", F.col("oh"), F.col("om"))
    closes = F.format_string("%02d:%02d", F.col("ch"), F.col("cm"))
    minutes = (F.col("ch") * 60 + F.col("cm")) - (F.col("oh") * 60 + F.col("om"))
    return (
        parts.select(
            "business_id",
            "day",
            opens.alias("opens"),
            closes.alias("closes"),
            F.when(minutes <= 0, minutes + 1440).otherwise(minutes).cast("int").alias("minutes_open"),
        )
        .distinct()
    )
