"""Rating prediction from review text."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codes import MAX_RATING, MIN_RATING
from tillhouse.functions.orders import has_written_review
from tillhouse.functions.times import timestamp_literal
from tillhouse.sources.scratch import materialize

# A term is a word, an emoji, or one character of a script that is written without spaces.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
TERM_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}\p{{So}}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]+"
)
TERM_BUCKETS = 2**16
L2_PENALTY = 0.05


def predicted_ratings(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the rated reviews before ``cutoff`` and score all other reviews.

    The model is a ridge regression on L1-normalised term frequencies, so long and short reviews
    are scored on the same scale.
    """
    rating = F.col("review_rating")
    is_rated = rating.between(MIN_RATING, MAX_RATING)
    is_before_cutoff = F.col("creation_date") < timestamp_literal(cutoff)
    reviews = orders.filter(has_written_review()).select(
        "order_id",
        F.when(is_rated, rating).alias("actual_rating"),
        F.lower("review_message").alias("text"),
        F.coalesce(is_rated & is_before_cutoff, F.lit(False)).alias("trains"),
    )
    examples = materialize(
        reviews.filter("trains").selectExpr("text", "double(actual_rating) AS label")
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    reviews_to_score = reviews.filter("NOT trains")
    if min_label == max_label:
        fallback_rating = min_label or (MIN_RATING + MAX_RATING) / 2
        scored = reviews_to_score.withColumn("prediction", F.lit(fallback_rating))
    else:
        regression = LinearRegression(solver="l-bfgs", regParam=L2_PENALTY, tol=1e-4)
        scored = regression.fit(_with_features(examples)).transform(
            _with_features(reviews_to_score)
        )
    clipped_rating = (
        f"least(greatest(round(prediction, 4), {MIN_RATING}), {MAX_RATING})"
    )
    return scored.selectExpr(
        "order_id", "actual_rating", f"{clipped_rating} AS predicted_rating"
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    terms = reviews.withColumn(
        "terms", F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0)
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=TERM_BUCKETS
    )
    normalizer = Normalizer(inputCol="counts", outputCol="features", p=1.0)
    return normalizer.transform(hashing_tf.transform(terms))
