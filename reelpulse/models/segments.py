"""User segmentation by activity volume, watch time and engagement."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.storage import snapshot

FEATURES = ("log_events", "quality_share", "comment_share", "mean_log_watch")

# A standard deviation this small is rounding error in a constant feature.
_CONSTANT_FEATURE_THRESHOLD = 1e-12

# A short k-means initialisation can leave a cluster empty when few users differ; if so, retry with more steps.
_INIT_STEPS = (2, 20)


def viewing_habits(interactions: DataFrame, rules: BuzzRules = BUZZ) -> DataFrame:
    """Compute ``FEATURES`` for each user. Negative watch times are clamped to 0."""
    return interactions.groupBy("actor_id").agg(
        log(count("*")).alias("log_events"),
        avg(rules.is_quality().cast("int")).alias("quality_share"),
        avg((col("event_type") == "comment").cast("int")).alias("comment_share"),
        avg(log1p(greatest("watch_time_ms", lit(0)))).alias("mean_log_watch"),
    )


def segment_users(
    interactions: DataFrame,
    rules: BuzzRules = BUZZ,
    num_segments: int = 6,
    seed: int = 42,
) -> DataFrame:
    """Return each user's features and ``segment``, assigned by k-means on the standardised features."""
    user_features = snapshot(viewing_habits(interactions, rules), "viewing-habits")
    stats = user_features.select(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES)
    ).first()
    if stats[0][0] is None:
        return user_features.withColumn("segment", lit(0))
    scaled_cols = (
        (
            (col(name) - mean) / stddev
            if stddev > _CONSTANT_FEATURE_THRESHOLD
            else lit(0.0)
        )
        for name, (mean, stddev) in stats.asDict().items()
    )
    training_df = user_features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    for init_steps in _INIT_STEPS:
        estimator = KMeans(
            k=num_segments,
            seed=seed,
            initSteps=init_steps,
            maxIter=50,
            tol=0.02,
            predictionCol="segment",
        )
        model = estimator.fit(training_df)
        if all(model.summary.clusterSizes):
            break
    return model.transform(training_df).drop("features")
