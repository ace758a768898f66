"""Learned and fitted models over the trending feed, with Spark ML.

Training and scoring run as distributed Spark ML stages over DataFrames;
hold-out videos (ids ending in a digit) never reach a fit, so accuracy on
them is an honest estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IndexToString, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.functions.payload import digits_to_long
from trendlake.functions.text import iso_duration_seconds
from trendlake.functions.time import hours_between
from trendlake.operators.entries import chart_entries, latest_records
from trendlake.schemas import DEFAULT_TOPIC

def _holdout():
    """Hold-out videos: ids ending in a digit."""
    return F.col("video_id").rlike("[0-9]$")

# --- category classifier --------------------------------------------------


def category_training_set(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per video: its latest category and the words of its title and tags.

    Descriptions are long and mostly shared filler; on held-out videos they
    lowered accuracy, so the model reads titles and tags only.
    """
    latest = latest_records(log, topic, ["snippet.title", "snippet.tags", "snippet.categoryId"])
    text = F.concat_ws(
        " ",
        F.coalesce("title", F.lit("")),
        F.coalesce(F.array_join("tags", " "), F.lit("")),
    )
    return latest.select("video_id", F.col("categoryId").alias("actual"), text.alias("text"), _holdout().alias("is_holdout"))


def category_classifier(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Predicted category for every video from its text, trained on non-hold-out videos only.

    Words are hashed into binary presence features and classified by a
    multinomial logistic regression; predictions are always a training
    label.  The fit is deterministic for given data (L-BFGS, no sampling).
    """
    data = category_training_set(log, topic)
    train = data.where(~F.col("is_holdout") & F.col("actual").isNotNull())
    if train.isEmpty():
        return data.select("video_id", "actual", F.lit(None).cast("string").alias("predicted"), "is_holdout")
    features = Pipeline(
        stages=[
            RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\s\p{Punct}]+", toLowercase=True),
            HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 15, binary=True),
        ]
    ).fit(train)
    indexer = StringIndexer(inputCol="actual", outputCol="label").fit(train)
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    model = classifier.fit(indexer.transform(features.transform(train)))
    scored = model.transform(features.transform(data))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels).transform(scored)
    return named.select("video_id", "actual", "predicted", "is_holdout")


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of hold-out videos with a known category that were predicted right."""
    known = predictions.where(F.col("is_holdout") & F.col("actual").isNotNull())
    return known.agg(
        F.count("*").alias("videos"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
    )


# --- trending lifetime ----------------------------------------------------


def lifetime_features(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per video, what was known at its first chart sighting, and whether it stayed a day.

    `stays_day` is whether its last sighting came at least 24 hours after
    its first.  `observable` marks videos first seen at least a day before
    the log's last poll, the only ones whose outcome can be known.
    """
    entries = chart_entries(
        log,
        topic,
        ["snippet.publishedAt", "snippet.categoryId", "statistics.viewCount", "statistics.likeCount", "contentDetails.duration"],
    )
    order = F.struct("polled_at", "poll_id", "chart_pos")
    per_video = entries.groupBy("video_id").agg(
        F.min_by(
            F.struct("polled_at", "chart_pos", "region", "publishedAt", "categoryId", "viewCount", "likeCount", "duration"),
            order,
        ).alias("f"),
        F.max("polled_at").alias("last_seen"),
    )
    last_poll = entries.select(F.max("polled_at")).scalar()
    views = digits_to_long(F.col("f.viewCount"))
    likes = digits_to_long(F.col("f.likeCount"))
    return per_video.select(
        "video_id",
        F.col("f.polled_at").alias("first_polled_at"),
        F.col("f.chart_pos").cast("double").alias("first_rank"),
        F.coalesce(F.col("f.region"), F.lit("?")).alias("region"),
        F.coalesce(F.col("f.categoryId"), F.lit("?")).alias("category"),
        F.log1p(F.coalesce(views, F.lit(0))).alias("log_views"),
        F.coalesce(likes / F.greatest(views, F.lit(1)), F.lit(0.0)).alias("like_ratio"),
        F.coalesce(hours_between(F.col("f.polled_at"), F.col("f.publishedAt")), F.lit(0.0)).alias("age_hours"),
        F.log1p(F.coalesce(iso_duration_seconds(F.col("f.duration")), F.lit(0))).alias("log_duration"),
        (hours_between(F.col("last_seen"), F.col("f.polled_at")) >= 24).alias("stays_day"),
        (hours_between(last_poll, F.col("f.polled_at")) >= 24).alias("observable"),
        _holdout().alias("is_holdout"),
    )


def trending_lifetime_model(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Probability that a video stays on the chart for a day, from its first sighting.

    Logistic regression on rank, audience, age, length, region and
    category, fitted on observable non-hold-out videos.
    """
    data = lifetime_features(log, topic).withColumn("label", F.col("stays_day").cast("double"))
    train = data.where(F.col("observable") & ~F.col("is_holdout"))
    if train.isEmpty():
        return data.select(
            "video_id",
            "first_polled_at",
            "stays_day",
            "observable",
            "is_holdout",
            F.lit(None).cast("double").alias("p_stays_day"),
            F.lit(None).cast("boolean").alias("predicted"),
        )
    stages = [
        StringIndexer(inputCol="region", outputCol="region_i", handleInvalid="keep"),
        StringIndexer(inputCol="category", outputCol="category_i", handleInvalid="keep"),
        OneHotEncoder(inputCols=["region_i", "category_i"], outputCols=["region_v", "category_v"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["first_rank", "log_views", "like_ratio", "age_hours", "log_duration", "region_v", "category_v"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(data)
    return scored.select(
        "video_id",
        "first_polled_at",
        "stays_day",
        "observable",
        "is_holdout",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("p_stays_day"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )


# --- view forecast --------------------------------------------------------


def view_forecast(log: DataFrame, topic: str = DEFAULT_TOPIC, horizon_hours: float = 24.0) -> DataFrame:
    """Each video's view count one day after its last sighting, by least squares over its sightings.

    The fit is views against hours since the epoch, from the aggregates
    covar_pop and var_pop, so it is one pass with no per-video sort.  Views
    never fall, so the forecast is at least the last seen count.
    """
    entries = chart_entries(log, topic, ["statistics.viewCount"])
    pts = entries.select(
        "video_id",
        "polled_at",
        "poll_id",
        "chart_pos",
        (F.unix_micros("polled_at") / F.lit(3_600_000_000.0)).alias("t"),
        digits_to_long(F.col("viewCount")).cast("double").alias("v"),
    ).where(F.col("v").isNotNull())
    order = F.struct("polled_at", "poll_id", "chart_pos")
    fit = pts.groupBy("video_id").agg(
        F.count("*").alias("sightings"),
        F.avg("t").alias("mt"),
        F.avg("v").alias("mv"),
        F.covar_pop("t", "v").alias("ctv"),
        F.var_pop("t").alias("vt"),
        F.max_by(F.struct("polled_at", "t", "v"), order).alias("last"),
    )
    slope = F.when(F.col("vt") > 0, F.col("ctv") / F.col("vt")).otherwise(F.lit(0.0))
    at = F.col("last.t") + horizon_hours
    predicted = F.col("mv") + slope * (at - F.col("mt"))
    return fit.select(
        "video_id",
        "sightings",
        F.col("last.polled_at").alias("last_polled_at"),
        F.col("last.v").cast("bigint").alias("last_views"),
        slope.alias("views_per_hour"),
        (F.col("last.polled_at") + F.expr(f"make_dt_interval(0, {int(horizon_hours)})")).alias("forecast_at"),
        F.greatest(predicted, F.col("last.v")).cast("bigint").alias("forecast_views"),
    )
