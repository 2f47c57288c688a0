"""Rating prediction: a bias baseline plus a low-rank ALS model of what remains.

The baseline is the global mean plus a damped user offset and a damped movie
offset, each one grouped aggregation. Spark ML's ALS (alternating least
squares over blocked user and item factors) then fits the residuals. A
prediction is baseline plus residual, clipped to the rating scale; for
unknown ids the residual falls back to zero.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources import scratch


@dataclass
class RatingModel:
    mean: float
    user_bias: DataFrame
    item_bias: DataFrame
    factors: ALSModel
    low: float = 1.0
    high: float = 5.0


def fit_rating_model(
    train: DataFrame,
    user: str = "UserID",
    item: str = "MovieID",
    rating: str = "Ratings",
    rank: int = 8,
    reg: float = 0.1,
    max_iter: int = 10,
    damping: float = 10.0,
    seed: int = 7,
) -> RatingModel:
    """Fit the baseline and the residual factors on one rating per (user, item)."""
    scratch.shared_root(train.sparkSession)
    t = train.select(F.col(user).alias("u"), F.col(item).alias("i"), F.col(rating).cast("double").alias("r"))
    mean = t.agg(F.avg("r")).first()[0]
    item_bias = t.groupBy("i").agg((F.sum(F.col("r") - mean) / (F.count(F.lit(1)) + damping)).alias("bi"))
    with_item = t.join(item_bias, "i")
    user_bias = with_item.groupBy("u").agg(
        (F.sum(F.col("r") - mean - F.col("bi")) / (F.count(F.lit(1)) + damping)).alias("bu")
    )
    residual = with_item.join(user_bias, "u").select(
        "u", "i", (F.col("r") - mean - F.col("bi") - F.col("bu")).alias("res")
    )
    als = ALS(
        userCol="u",
        itemCol="i",
        ratingCol="res",
        rank=rank,
        regParam=reg,
        maxIter=max_iter,
        seed=seed,
        coldStartStrategy="nan",
        nonnegative=False,
    )
    return RatingModel(mean, user_bias, item_bias, als.fit(residual))


def predict(model: RatingModel, rows: DataFrame, user: str = "UserID", item: str = "MovieID") -> DataFrame:
    """``rows`` with a ``prediction`` column: finite and within the rating scale."""
    keyed = rows.withColumn("u", F.col(user)).withColumn("i", F.col(item))
    scored = model.factors.transform(keyed)
    scored = scored.join(model.user_bias, "u", "left").join(model.item_bias, "i", "left")
    res = F.when(F.isnan("prediction") | F.col("prediction").isNull(), F.lit(0.0)).otherwise(F.col("prediction"))
    raw = F.lit(model.mean) + F.coalesce("bu", F.lit(0.0)) + F.coalesce("bi", F.lit(0.0)) + res
    clipped = F.least(F.greatest(raw, F.lit(model.low)), F.lit(model.high))
    return scored.select(*rows.columns, clipped.alias("prediction"))
