"""Star-rating prediction from review text with Spark ML.

Tokens (Unicode letters and digits) are hashed into a fixed-width term
vector, weighted by inverse document frequency and fed to a multinomial
logistic regression.  Everything runs distributed in the JVM; the model is
fitted on a reproducible hash split of the review ids and evaluated on the
held-out part.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5  # one bucket of five is held out


def _with_split(deduped: DataFrame) -> DataFrame:
    """Reviews that have text; only those of one to five whole stars can teach or test."""
    labelled = F.coalesce(F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit(False))
    return deduped.where(F.col("text").isNotNull()).select(
        "review_id",
        "text",
        "stars",
        (F.col("stars") - 1.0).alias("label"),
        F.when(~labelled, F.lit("unlabelled"))
        .when(
            F.pmod(F.xxhash64("review_id"), F.lit(HOLDOUT_BUCKETS)) == 0, F.lit("test")
        )
        .otherwise(F.lit("train")).alias("split"),
    )


def star_model(num_features: int = 1 << 18, max_iter: int = 60, reg: float = 0.02) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features", labelCol="label", family="multinomial", maxIter=max_iter, regParam=reg
            ),
        ]
    )


def fit_star_model(deduped: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training split; return the model and all reviews with text."""
    rows = _with_split(deduped).checkpoint(eager=True)
    model = star_model().fit(rows.where(F.col("split") == "train"))
    return model, rows


def predict_stars(deduped: DataFrame) -> DataFrame:
    """Predicted star rating for every deduplicated review that has text, with its split."""
    model, rows = fit_star_model(deduped)
    scored = model.transform(rows)
    return scored.select(
        "review_id",
        "split",
        "stars",
        (F.col("prediction") + 1.0).alias("predicted_stars"),
    )
