"""Queries that build review queues from model scores and evaluate them against non-model baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from fraudsieve.defaults import (
    RESAMPLES,
    TEAM_CAPACITY,
    TRAIN_CAPACITY,
    VALIDATE_CAPACITY,
)
from fraudsieve.functions.calendar import year_month
from fraudsieve.operators import baselines, capacity, curves, policies, review, runs
from fraudsieve.operators.splits import ValidationSplit
from fraudsieve.plans import stages
from fraudsieve.queries.preparation import labelled_history
from fraudsieve.sources.scratch import new_scratch_folder
from fraudsieve.sources.tables import Tables, write_table


def with_month_text(summaries: DataFrame) -> DataFrame:
    """Convert ``month_list`` in evaluation summaries to a comma-separated string for flat reports."""
    return summaries.withColumn("month_list", array_join("month_list", ","))


def evaluation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each score to its transaction's label, timestamp and amount."""
    columns = (
        "model_name",
        "event_id",
        "score",
        "is_fraud_flag",
        "transaction_time",
        "transaction_amount",
    )
    return _load_evaluation_frame(spark, data_dir).select(*columns)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 120 highest-scoring transactions per model and month, ranked for review."""
    tables = Tables(spark, data_dir)
    return review.build_analyst_queue(
        tables.predictions, tables.transactions, VALIDATE_CAPACITY
    ).select(
        "model_name",
        year_month(),
        "review_rank",
        "event_id",
        "score",
        "transaction_time",
        "account_number",
        "merchant_id",
        "transaction_amount",
    )


def review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each scored transaction within its month and classify it as a true/false positive/negative."""
    return review.rank_monthly(
        evaluation_frame(spark, data_dir).drop("transaction_amount")
    ).select(
        "model_name",
        "event_id",
        year_month(),
        col("review_rank").alias("score_rank"),
        review.review_outcome(VALIDATE_CAPACITY).alias("txn_classification"),
    )


def monthly_fraud_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume, fraud totals and remaining fraud loss under each model and random review."""
    return review.monthly_losses(
        review.build_monthly_ledger(
            evaluation_frame(spark, data_dir), VALIDATE_CAPACITY
        )
    )


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a summary comparing each model's prevented fraud loss with the expected value under random review."""
    return _evaluate(spark, data_dir, resamples=None)


def evaluate_with_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate as in ``evaluate_predictions``, using the mean of 300 random review samples as the baseline."""
    return _evaluate(spark, data_dir, resamples=RESAMPLES)


def mean_loss_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean monthly fraud loss reduction relative to random review."""
    return review.mean_loss_reduction(
        review.build_monthly_ledger(
            evaluation_frame(spark, data_dir), VALIDATE_CAPACITY
        )
    )


def missed_fraud_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's reviews and missed fraud by entry mode and by merchant category."""
    return review.missed_fraud_by_segment(
        _load_evaluation_frame(spark, data_dir),
        VALIDATE_CAPACITY,
        ["pos_entry_mode", "mcc"],
    )


def queue_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review queues to find the reviews and fraud value gained and lost by switching models."""
    return policies.queue_overlap(evaluation_frame(spark, data_dir), VALIDATE_CAPACITY)


def cutoff_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest fraud prevention using the previous month's score cutoff to avoid look-ahead bias."""
    return policies.backtest_cutoff_policy(
        evaluation_frame(spark, data_dir), VALIDATE_CAPACITY
    )


def capacity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevented fraud at each monthly review capacity from 1 to the team's limit of 400."""
    return capacity.capacity_sweep(evaluation_frame(spark, data_dir), TEAM_CAPACITY)


def capacity_for_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum monthly review capacity each model needs to prevent 50%, 70% and 90% of fraud value."""
    return capacity.capacity_for_target(evaluation_frame(spark, data_dir))


def review_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the team's 400 monthly reviews to each split and compute the share of rows covered."""
    return runs.review_capacity(
        Tables(spark, data_dir).transactions, ValidationSplit(), TEAM_CAPACITY
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every score threshold."""
    return curves.precision_recall_curve(evaluation_frame(spark, data_dir))


def approx_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's precision-recall curve with 100 points so it can be plotted at any data size."""
    return curves.approximate_precision_recall_curve(evaluation_frame(spark, data_dir))


def model_lift_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift (precision relative to the fraud rate) against recall on transactions scored by all models."""
    tables = Tables(spark, data_dir)
    events = review.scored_events(
        tables.predictions, tables.transactions, tables.reports
    )
    return curves.lift_curves(
        review.explode_scores(
            curves.filter_scored_by_all_models(events, tables.predictions)
        )
    )


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's results for every configured split and return the mean and spread of its lift."""
    return runs.compare_runs(
        write_table(
            run_results(spark, data_dir), f"{new_scratch_folder(spark, 'runs')}/results"
        )
    )


def run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud prevented by each model and by random review on each configured run's validation set."""
    tables = Tables(spark, data_dir)
    run_configs = runs.list_runs(tables.read("run_configs"))
    return runs.evaluate_runs(
        tables.predictions, tables.transactions, tables.reports, run_configs
    )


def final_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fraud's share of turnover and its reduction by random and model review across configured splits."""
    return runs.headline_metrics(run_results(spark, data_dir))


def random_review_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each month's fraud loss over 300 random samples of 120 reviews."""
    return baselines.random_review_losses(
        labelled_history(spark, data_dir), VALIDATE_CAPACITY
    )


def hash_review_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud caught each month by reviewing a deterministic hash-based sample of 280 transactions."""
    return baselines.hash_review_months(_build_hash_review_ledger(spark, data_dir))


def hash_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's rank and review outcome under ``hash_review_baseline``."""
    labelled = labelled_history(spark, data_dir).select(
        "event_id", "transaction_time", "is_fraud_flag"
    )
    return review.rank_monthly(
        review.with_random_order(labelled), by=(), order=["random_order"]
    ).select(
        "event_id",
        year_month(),
        "review_rank",
        review.review_outcome(TRAIN_CAPACITY).alias("txn_classification"),
    )


def monthly_loss_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud loss as a percentage of monthly turnover, with no review and with random review."""
    return baselines.loss_fractions(_build_hash_review_ledger(spark, data_dir))


def baseline_loss_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total fraud loss over the full history, with no review and with random review."""
    return baselines.loss_totals(_build_hash_review_ledger(spark, data_dir))


def amount_rule_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fraud prevented by a rule-based baseline that reviews each month's 400 largest transactions."""
    return baselines.evaluate_amount_baseline(
        labelled_history(spark, data_dir), TEAM_CAPACITY
    )


def _load_evaluation_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return review.build_evaluation_frame(
        tables.predictions, tables.transactions, tables.reports
    )


def _build_hash_review_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return baselines.hash_review_ledger(
        labelled_history(spark, data_dir), TRAIN_CAPACITY
    )


def _evaluate(spark: SparkSession, data_dir: str, resamples: int | None) -> DataFrame:
    tables = Tables(spark, data_dir)
    summaries = stages.evaluate(
        spark,
        predictions=tables.predictions,
        labels=tables.reports,
        transactions=tables.transactions,
        destination=f"{new_scratch_folder(spark, 'evaluation')}/summaries",
        resamples=resamples,
    )
    return with_month_text(summaries)
