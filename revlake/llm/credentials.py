"""Secret scanning that links the parts of a credential.

A credential usually comes in parts: an access identifier, the secret itself and
the endpoint it opens.  Strong forms (a labelled secret, an access key id, a long
hex string) are always reported.  Weak forms (a bare random token, a short value
after ``pwd=``, a client id) are reported only when a complementary part lies in
the same scope, that is, within ``scope_chars`` characters in the same text.

Everything is DataFrame work.  The parts of a text become rows with their
intervals, and a range-framed window joins each part with those around it, so no
pair of parts is ever emitted and a text with many parts costs one sort.

Defined cases: a null or empty text has no parts and keeps its row; repeated rows
are judged one by one; a null ``doc_id`` is kept; other columns never take part.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Strong kinds in the order in which ties on the start are listed.
STRONG_KINDS = ("assign", "access", "hex")

# Three kinds of characters in what follows, which may hold the further ones given.
_MIXED = "(?=[A-Za-z{0}]*+[0-9])(?=[a-z0-9{0}]*+[A-Z])(?=[A-Z0-9{0}]*+[a-z])"
# A random token: 40 characters of Base64, or 20 to 256 with a mixed stretch of 12 between separators,
# which the words of file paths and hyphenated names lack.  The path of a URL names a page and is left out.
_BARE = (
    "(?<![A-Za-z0-9+/_-])" + _MIXED.format("+/_-") + "(?:[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_=-])"
    "|(?!//)(?=(?:[A-Za-z0-9+]*+[/_-]){0,60}?" + _MIXED.format("+") + "[A-Za-z0-9+]{12})"
    r"""(?<!://[^\s"'<>?:]{1,200})[A-Za-z0-9+/_-]{20,256}+(?![A-Za-z0-9+/_-])={0,2})"""
)

# kind: (pattern, group holding the value, least length of the value, part of a credential).
# Java patterns; the first match from the left wins and its text is not searched again.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 6, "secret",
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20, "identifier"),
    "hex": (r"[0-9a-f]{24,}", 0, 24, "secret"),
    "account": (
        r"""(?i)(?<![A-Za-z0-9])(client_?id|access_?key_?id|account|username|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._+-]+)""",
        2, 3, "identifier",
    ),
    "phrase": (
        r"""(?i)(?<![A-Za-z0-9])(pwd|passphrase|private_?key|secret_?(?:access_?)?key|credential)["']?\x20*[:=]\x20*["']?([^\s"'<>,;]+)""",
        2, 4, "secret",
    ),
    "bare": (_BARE, 0, 20, "secret"),
    "endpoint": (r"""(?i)\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""", 0, 8, "endpoint"),
}

# Characters of which a match of a kind has at least one.
SIGNS = {"assign": (":", "="), "access": ("AKIA",), "account": (":", "="), "phrase": (":", "="), "endpoint": ("://",)}

SCOPE_CHARS = 300


def _kind_matches(text: Column, kind: str) -> Column:
    """Matches of one kind, each with the length of the text between it and the one before."""
    pattern, group, _, _ = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    matches = F.transform(
        F.arrays_zip(
            F.split(text, pattern, -1).alias("gap"), found.alias("found"), values.alias("value")
        ),
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"),
            i.alias("nth"),
            F.length(m["gap"]).alias("gap"),
            F.length(m["found"]).alias("size"),
            F.length(m["value"]).alias("value_size"),
        ),
    )
    # A plain search for the sign that a kind needs spares most texts the pattern.
    possible = [F.contains(text, F.lit(sign)) for sign in SIGNS.get(kind, ())] or [F.lit(True)]
    return F.when(reduce(or_, possible) & text.rlike(pattern), matches)


def text_key(text: Column) -> Column:
    """Key that tells the texts stored under one document id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def credential_spans(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key`` and ``spans``.

    ``spans`` is an array of (start, rank, end, kind, strong) ordered by start and
    then by kind; positions count characters and the end is exclusive.
    """
    text = F.col("text")
    kinds = list(PATTERNS)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        text_key(text).alias("text_key"),
        *[_kind_matches(text, kind).alias(kind) for kind in kinds],
    )
    no_match = "array<struct<kind:string,nth:int,gap:int,size:int,value_size:int>>"
    parts = found.select(
        "row", "doc_id", "text_key",
        F.explode_outer(
            F.filter(
                F.concat(*[F.coalesce(F.col(kind), F.array().cast(no_match)) for kind in kinds]),
                lambda m: m["size"].isNotNull(),
            )
        ).alias("part"),
    ).select("row", "doc_id", "text_key", "part.*")

    # The text before a match is all earlier gaps and matches of its kind.
    before = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    least = F.create_map(*[F.lit(x) for kind in kinds for x in (kind, PATTERNS[kind][2])])
    role = F.create_map(*[F.lit(x) for kind in kinds for x in (kind, PATTERNS[kind][3])])
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate(kinds) for x in (kind, i)])
    placed = (
        parts.repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("valid", F.coalesce(F.col("value_size") >= least[F.col("kind")], F.lit(False)))
        .withColumn("rank", rank[F.col("kind")])
        .withColumn("role", F.when(F.col("valid"), role[F.col("kind")]))
        .withColumn("strong", F.col("valid") & F.col("kind").isin(*STRONG_KINDS))
    )

    # Interval join: every part sees which roles its scope holds.
    scope = Window.partitionBy("row").orderBy("start").rangeBetween(-scope_chars, scope_chars)
    so_far = Window.partitionBy("row").orderBy("start").rangeBetween(Window.unboundedPreceding, 0)

    def near(name: str) -> Column:
        return F.max(F.col("role") == name).over(scope)

    linked = placed.select(
        "row", "doc_id", "text_key", "start", "rank", "end", "kind", "strong", "role",
        near("identifier").alias("near_identifier"),
        near("secret").alias("near_secret"),
        near("endpoint").alias("near_endpoint"),
        F.max(F.when(F.col("strong"), F.col("end"))).over(so_far).alias("strong_end"),
    )
    complement = (
        F.when(F.col("role") == "secret", F.col("near_identifier") | F.col("near_endpoint"))
        .when(F.col("role") == "identifier", F.col("near_secret"))
        .otherwise(False)
    )
    inside_strong = F.coalesce(F.col("strong_end") > F.col("start"), F.lit(False))
    reported = F.col("strong") | (complement & ~inside_strong)
    span = F.struct("start", "rank", "end", "kind", "strong")
    return (
        linked.groupBy("row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("text_key").alias("text_key"),
            F.array_sort(F.collect_list(F.when(reported, span))).alias("spans"),
        )
        .drop("row")
    )


def redact_credentials(docs: DataFrame, scope_chars: int = SCOPE_CHARS, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by ``mask``, overlaps as one.

    A text without spans is returned unchanged.
    """
    spans = (
        credential_spans(docs, scope_chars)
        .filter(F.size("spans") > 0)
        .select(
            F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("spans").alias("_spans")
        )
        .dropDuplicates(["_doc_id", "_text_key"])
    )
    kept = F.aggregate(
        F.col("_spans"),
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end")),
        lambda done, s: F.struct(
            F.when(
                s["start"] >= done["end"],
                F.concat(
                    done["text"],
                    F.substring(F.col("text"), (done["end"] + 1).cast("int"), (s["start"] - done["end"]).cast("int")),
                    F.lit(mask),
                ),
            ).otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], s["end"]).alias("end"),
        ),
        lambda done: F.concat(
            done["text"], F.substring(F.col("text"), (done["end"] + 1).cast("int"), F.length("text"))
        ),
    )
    keyed = docs.withColumn("_key", text_key(F.col("text")))
    joined = keyed.join(
        spans,
        keyed["doc_id"].eqNullSafe(spans["_doc_id"]) & (keyed["_key"] == spans["_text_key"]),
        "left",
    )
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(kept)).select(
        *docs.columns
    )
