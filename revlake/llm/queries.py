"""The operators applied to whole tables with production parameters.

Every function takes ``(spark, tables_dir)``, reads the tables it needs from that
folder and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import (
    credentials,
    decontamination,
    language,
    neighbours,
    packing,
    pages,
    personal_data,
    repeats,
    search,
    sharding,
    toxicity,
)
from revlake.llm.near_duplicates import near_duplicate_components

# One document in this many has its language withheld from the fit.
HOLD_OUT = 5
# Every vector whose id is a multiple of this is a query.
QUERY_STEP = 100
SHARD_BYTES = 64 << 20
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain forms, and all spans."""
    found = personal_data.find_personal_data(
        _table(spark, tables_dir, "documents"), personal_data.fit_span_model(spark)
    )
    plain = F.col("plain")
    return found.select(
        "doc_id",
        *[_count(plain, kind) for kind in personal_data.KINDS],
        F.sha2(_listed(plain), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat(plain, F.col("added")))).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that also stand in a benchmark item, ten in a row."""
    found = decontamination.find_benchmark_text(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def fit_on_labelled(docs: DataFrame) -> language.LanguageModel:
    """Fit the language model on the documents that are not held out."""
    return language.fit_languages(docs.filter(~_held_out()))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HOLD_OUT == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with those held out of the fit marked."""
    docs = _table(spark, tables_dir, "documents")
    found = language.identify_languages(docs.select("doc_id", "text"), fit_on_labelled(docs))
    return found.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.size("language_spans").cast("long").alias("n_spans"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document; no shard holds more than 64 MiB of text."""
    docs = _table(spark, tables_dir, "documents")
    # Sizes are taken first, so that the join with the directory moves no text.
    return sharding.shard_documents(docs.select("doc_id", "text"), SHARD_BYTES).select(
        "doc_id", "n_bytes", "shard", "shard_bytes"
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of all documents, each a training sequence whose length is a power of two."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    packed = packing.pack_documents(_table(spark, tables_dir, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def credential_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and digest of the strong forms, and all spans."""
    found = credentials.credential_spans(_table(spark, tables_dir, "documents"))
    strong = F.filter("spans", lambda s: s["strong"])
    return found.select(
        "doc_id",
        *[_count(strong, kind) for kind in credentials.STRONG_KINDS],
        F.sha2(_listed(strong), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return near_duplicate_components(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    return pages.extract_main_text(_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty best documents for the text of every benchmark item."""
    return search.search_documents(
        _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark")
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with those held out of the fit marked."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter(~_held_out())
    found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return found.select(
        "doc_id",
        _held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
