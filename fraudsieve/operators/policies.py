"""What-if analysis of alternative review policies: a different model, a real-time score cutoff or a hard rule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    sort_array,
    when,
)

from fraudsieve.functions.calendar import year_month
from fraudsieve.functions.money import pence, pence_to_pounds, sum_where
from fraudsieve.operators import review
from fraudsieve.operators.labels import is_fraud
from fraudsieve.sources.scratch import broadcast_if_small, checkpoint_rows


def queue_overlap(scored_df: DataFrame, capacity: int) -> DataFrame:
    """For each pair of models, compute the review count and fraud amount in both queues and in only one."""
    # One row per set of models that queued the same event, so the row count never exceeds the number of reviews.
    model_set_totals = checkpoint_rows(
        review.build_review_queue(scored_df, capacity)
        .groupBy("event_id", (col("is_fraud_flag") * pence()).alias("pence"))
        .agg(sort_array(collect_set("model_name")).alias("models"))
        .groupBy("models")
        .agg(count("*").alias("reviews"), F.sum("pence").alias("pence"))
    )
    all_models = model_set_totals.select(explode("models").alias("model")).agg(
        sort_array(collect_set("model"))
    )
    in_a = array_contains("models", col("model_a"))
    in_b = array_contains("models", col("model_b"))
    overlap_conditions = {
        "both": in_a & in_b,
        "only_a": in_a & ~in_b,
        "only_b": in_b & ~in_a,
    }
    return (
        model_set_totals.withColumn("all_models", all_models.scalar())
        .withColumn("model_a", explode("all_models"))
        .withColumn(
            "model_b",
            explode(F.filter("all_models", lambda model: model > col("model_a"))),
        )
        .groupBy("model_a", "model_b")
        .agg(
            *(
                sum_where(condition, col("reviews")).alias(f"{name}_count")
                for name, condition in overlap_conditions.items()
            ),
            *(
                pence_to_pounds(sum_where(condition, col("pence"))).alias(
                    f"{name}_fraud_amount"
                )
                for name, condition in overlap_conditions.items()
            ),
        )
    )


def backtest_cutoff_policy(scored_df: DataFrame, capacity: int) -> DataFrame:
    """Compare the fraud loss prevented by real-time review with that prevented by ranking in hindsight.

    A month's ``cutoff`` is the lowest score in the previous calendar month's queue. Transactions scoring
    at or above it raise alerts, which are reviewed chronologically until capacity is exhausted.
    """
    keys = ["model_name", "month_index"]
    scored_df = review.materialize_ledger_inputs(scored_df, "model_name", "score")
    prevented_loss = pence_to_pounds(sum_where(is_fraud(), pence()))
    month_window = Window.partitionBy("model_name").orderBy("month_index")
    monthly_cutoffs = checkpoint_rows(
        review.build_review_queue(scored_df, capacity)
        .groupBy(*keys)
        .agg(
            F.min("score").alias("lowest_score"),
            prevented_loss.alias("hindsight_prevented_fraud_loss"),
        )
        .withColumn(
            "cutoff", F.max("lowest_score").over(month_window.rangeBetween(-1, -1))
        )
        .filter(col("cutoff").isNotNull())
    )
    alerts = (
        review.with_month(scored_df)
        .join(broadcast_if_small(monthly_cutoffs), keys)
        .filter(col("score") >= col("cutoff"))
    )
    ledger = review.build_ordered_ledger(
        alerts, capacity, ["transaction_time", "event_id"], review.MODEL_KEYS
    )
    return (
        monthly_cutoffs.join(ledger, keys, "left")
        .fillna(0, ["txn_count", "reviewed_count", "caught_pence"])
        .select(
            "model_name",
            year_month(),
            "cutoff",
            col("txn_count").alias("alert_count"),
            "reviewed_count",
            pence_to_pounds("caught_pence").alias("prevented_fraud_loss"),
            "hindsight_prevented_fraud_loss",
        )
    )


def over_limit_fraud(labelled: DataFrame) -> DataFrame:
    """Aggregate volume and fraud by month and ``cash_band`` (how far the amount exceeds the available cash)."""
    amount = col("transaction_amount")
    cash = col("available_cash")
    cash_band = (
        when(cash.isNull(), "unknown")
        .when(amount <= cash, "within")
        .when(amount <= 2 * cash, "over")
        .otherwise("far_over")
    )
    totals = (
        review.with_month(labelled)
        .groupBy("month_index", cash_band.alias("cash_band"))
        .agg(
            count("*").alias("txn_count"),
            pence_to_pounds(F.sum(pence())).alias("txn_amount"),
            count_if(is_fraud()).alias("fraud_count"),
            pence_to_pounds(sum_where(is_fraud(), pence())).alias("fraud_amount"),
            avg("is_fraud_flag").alias("fraud_rate"),
        )
    )
    return totals.select(year_month(), *totals.columns[1:])


def merchant_activity_after_report(labelled: DataFrame) -> DataFrame:
    """Aggregate each merchant's fraud and non-fraud transactions on the days after its first fraud report."""
    # Pre-aggregating by day bounds each merchant's window partition size, regardless of transaction volume.
    daily_totals = (
        labelled.filter(col("merchant_id").isNotNull())
        .groupBy(
            "merchant_id",
            col("transaction_time").cast("date").alias("day"),
            "is_fraud_flag",
        )
        .agg(
            count("*").alias("rows"),
            F.sum(pence()).alias("pence"),
            F.min("reported_time").alias("reported"),
        )
        .withColumn(
            "first_reported_time",
            F.min("reported").over(Window.partitionBy("merchant_id")),
        )
        .filter(col("first_reported_time").isNotNull())
    )
    is_after_report = col("day") > col("first_reported_time").cast("date")

    def build_post_report_aggs(class_name: str, class_filter: Column) -> list[Column]:
        return [
            sum_where(is_after_report & class_filter, col("rows")).alias(
                f"later_{class_name}_count"
            ),
            pence_to_pounds(
                sum_where(is_after_report & class_filter, col("pence"))
            ).alias(f"later_{class_name}_amount"),
        ]

    return daily_totals.groupBy("merchant_id").agg(
        sum_where(is_fraud(), col("rows")).alias("fraud_count"),
        F.min("first_reported_time").alias("first_reported_time"),
        *build_post_report_aggs("fraud", is_fraud()),
        *build_post_report_aggs("honest", ~is_fraud()),
    )
