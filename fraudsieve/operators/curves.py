"""Precision-recall and lift curves for model scores."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    map_values,
    posexplode,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fraudsieve.operators.labels import is_fraud
from fraudsieve.operators.ordering import running_totals
from fraudsieve.operators.sketches import approximate_quantiles
from fraudsieve.sources.scratch import broadcast_if_small, checkpoint_rows


def _threshold_totals(frame: DataFrame) -> DataFrame:
    """Count ``rows`` and ``frauds`` per model and score, with running (descending score) and overall totals."""
    threshold_counts = frame.groupBy("model_name", col("score").alias("threshold")).agg(
        count("*").alias("rows"), count_if(is_fraud()).alias("frauds")
    )
    totals = running_totals(
        threshold_counts, ["model_name"], [desc("threshold")], ["rows", "frauds"]
    )
    return totals.withColumns(
        {
            "precision": col("running_frauds") / col("running_rows"),
            "recall": try_divide("running_frauds", "total_frauds"),
        }
    )


def precision_recall_curve(frame: DataFrame) -> DataFrame:
    """Compute precision and recall at every distinct score, plus an endpoint where no rows are flagged."""
    point = struct(
        "threshold",
        col("running_rows").alias("flagged_count"),
        col("running_frauds").alias("tp_count"),
        "precision",
        "recall",
    )
    endpoint = struct(
        lit(None).alias("threshold"),
        lit(0).alias("flagged_count"),
        lit(0).alias("tp_count"),
        lit(1.0).alias("precision"),
        lit(0.0).alias("recall"),
    )
    is_top_score = col("running_rows") == col("rows")
    points = when(is_top_score, array(endpoint, point)).otherwise(array(point))
    return _threshold_totals(frame).select("model_name", inline(points))


def filter_scored_by_all_models(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Keep events whose ``scores`` map has a non-null value for every model in ``predictions``."""
    model_count = predictions.agg(count_distinct("model_name")).scalar()
    return events.filter(size(array_compact(map_values("scores"))) == model_count)


def lift_curves(frame: DataFrame) -> DataFrame:
    """Compute recall and lift (precision divided by the fraud rate) at every distinct score."""
    fraud_rate = col("total_frauds") / col("total_rows")
    return _threshold_totals(frame).select(
        "model_name",
        "threshold",
        "recall",
        try_divide("precision", fraud_rate).alias("normalized_precision"),
    )


def approximate_precision_recall_curve(frame: DataFrame) -> DataFrame:
    """Compute 100 precision-recall points per model, one per ``recall_pct``, without sorting the scores.

    The thresholds are approximate quantiles of the scores of fraud rows. Precision and recall are
    then computed exactly at those thresholds.
    """
    frame = checkpoint_rows(frame.select("model_name", "score", "is_fraud_flag"))
    probabilities = [pct / 100 for pct in range(99, -1, -1)]
    descending_quantiles = approximate_quantiles(
        frame.filter(is_fraud()), ["model_name"], "score", probabilities
    )
    thresholds_df = checkpoint_rows(
        descending_quantiles.select("model_name", col("quantiles").alias("thresholds"))
    )

    # Binary search for the number of thresholds above each score.
    binned_df = frame.join(broadcast_if_small(thresholds_df), "model_name").withColumn(
        "above", lit(0)
    )
    for step in (64, 32, 16, 8, 4, 2, 1):
        probe_index = col("above") + step
        exceeds_score = try_element_at("thresholds", probe_index) > col("score")
        binned_df = binned_df.withColumn(
            "above", when(exceeds_score, probe_index).otherwise(col("above"))
        )
    bin_counts = binned_df.groupBy("model_name", "above").agg(
        count("*").alias("rows"), count_if(is_fraud()).alias("frauds")
    )

    points = thresholds_df.select(
        "model_name", posexplode("thresholds").alias("above", "threshold")
    )
    model_window = Window.partitionBy("model_name")
    tp_count = F.sum("frauds").over(model_window.orderBy("above"))
    return (
        points.unionByName(bin_counts, allowMissingColumns=True)
        .select(
            "model_name",
            (col("above") + 1).alias("recall_pct"),
            "threshold",
            (tp_count / F.sum("rows").over(model_window.orderBy("above"))).alias(
                "precision"
            ),
            (tp_count / F.sum("frauds").over(model_window)).alias("recall"),
        )
        .filter(col("threshold").isNotNull())
    )
