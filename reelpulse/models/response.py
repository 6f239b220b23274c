"""A model that predicts whether a viewer will respond to the first buzz alert for a reel.

To prevent data leakage, every feature comes from the friend graph or from complete hours before the
alert. A viewer's cumulative activity grows with the archive's age, so global activity is included
as a baseline.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, log, log1p

from reelpulse.functions.times import HOUR_MS, period_index
from reelpulse.operators.buzz_reports import alert_outcomes
from reelpulse.operators.fan_out import VIEWER_REEL_KEYS
from reelpulse.operators.rows import select_constants, explode_parameter_grid
from reelpulse.rules import BUZZ, BuzzRules
from reelpulse.scaling.joins import skew_join
from reelpulse.scaling.ordered import as_of_join, running_totals
from reelpulse.storage import snapshot


def build_training_examples(
    interactions: DataFrame, links: DataFrame, rules: BuzzRules = BUZZ
) -> DataFrame:
    """Return the first alerts for reels the viewer had not seen, with ``features`` and the ``responded`` label."""
    alerts = snapshot(
        alert_outcomes(interactions, links, rules).filter(~col("already_seen")),
        "first-alerts",
    )
    enriched = _with_graph_features(_with_activity(alerts, interactions), links)
    features = array(_feature_columns(max(links.count(), 1)))
    return snapshot(
        enriched.select(
            *VIEWER_REEL_KEYS, "alert_ms", "responded", features.alias("features")
        ),
        "alert-examples",
    )


def train(examples: DataFrame, path: str) -> None:
    """Fit the model on the output of ``build_training_examples`` and save it to a new ``path``.

    With no examples, the model always predicts 0.5.
    """
    if examples.isEmpty():
        zero_features = lit([0.0] * len(_feature_columns(1))).alias("features")
        examples = select_constants(
            examples.sparkSession,
            zero_features,
            explode_parameter_grid(responded=[False, True]),
        )
    training_df = examples.select(
        array_to_vector("features"), col("responded").cast("double")
    ).toDF("features", "label")
    LogisticRegression(family="binomial", regParam=1e-3, maxIter=20, tol=1e-4).fit(
        training_df
    ).save(path)


def predict(alerts: DataFrame, path: str) -> DataFrame:
    """Score ``build_training_examples`` rows with the saved model, replacing ``features`` with ``response_probability``."""
    scored = LogisticRegressionModel.load(path).transform(
        alerts.withColumn("features", array_to_vector("features"))
    )
    passthrough_cols = alerts.drop("features").columns
    return scored.select(
        *passthrough_cols,
        vector_to_array("probability")[1].alias("response_probability")
    )


def _feature_columns(num_links: int) -> list[Column]:
    return [
        log1p(coalesce("viewer_events", lit(0))),
        log1p(col("all_events") / num_links),
        (col("first_actor_id") != col("actor_id")).cast("double"),
        log("audience"),
        col("mutual").isNotNull().cast("double"),
    ]


def _with_activity(alerts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add the per-viewer and global cumulative interaction counts before the alert's hour."""
    hourly = snapshot(
        interactions.groupBy(
            col("actor_id").alias("viewer_id"),
            _hour_index("event_timestamp").alias("hour"),
        ).count(),
        "hourly-activity",
    )
    viewer_totals = running_totals(
        hourly, ["viewer_id"], ["hour"], {"viewer_events": "count"}
    )
    alert_hour = _hour_index("alert_ms")
    alerts = as_of_join(
        alerts,
        viewer_totals,
        ["viewer_id"],
        at=alert_hour - 1,
        since=col("hour"),
        values=["viewer_events"],
    )

    # The triggering event falls in the alert's hour, so that hour always has a row here.
    global_hourly = hourly.groupBy("hour").agg(
        F.sum("count").alias("count"), lit(True).alias("everyone")
    )
    global_totals = running_totals(
        global_hourly, ["everyone"], ["hour"], {"total": "count"}
    )
    prior_totals = global_totals.select(
        "hour", (col("total") - col("count")).alias("all_events")
    )
    return skew_join(alerts.withColumn("hour", alert_hour), prior_totals, ["hour"])


def _with_graph_features(alerts: DataFrame, links: DataFrame) -> DataFrame:
    """Add the audience size of the friend who triggered the alert, and whether their link to the viewer is mutual."""
    audience_sizes = links.groupBy("actor_id").agg(count("*").alias("audience"))
    reverse_links = links.select("viewer_id", "actor_id", lit(True)).toDF(
        "actor_id", "viewer_id", "mutual"
    )
    return skew_join(
        skew_join(alerts, audience_sizes, ["actor_id"]),
        reverse_links,
        ["actor_id", "viewer_id"],
        "left",
    )


def _hour_index(time_col: str) -> Column:
    return period_index(col(time_col), HOUR_MS)
