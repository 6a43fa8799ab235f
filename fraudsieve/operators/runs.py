"""Split balance statistics and the variability of evaluation results across repeated runs."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
    stddev_pop,
    try_divide,
    when,
)

from fraudsieve.functions.calendar import year_month
from fraudsieve.functions.hashing import hash_sort_key
from fraudsieve.functions.money import pence, pence_to_pounds, sum_where
from fraudsieve.operators import review
from fraudsieve.operators.labels import attach_labels
from fraudsieve.operators.splits import (
    TRAIN,
    VALIDATE,
    ValidationSplit,
    find_split_cutoffs,
    aggregate_splits,
)
from fraudsieve.sources.scratch import checkpoint_rows
from fraudsieve.sources.tables import explode_literal_rows, create_local_table

# Maximum number of runs processed in one pass over the data.
RUNS_PER_BATCH = 250

_STDDEV_TOLERANCE = 1e-9
_BALANCE_SCHEMA = """
    run_id string, year_month string, train_count long, validate_count long, train_fraud_count long,
    validate_fraud_count long, train_fraud_amount double, validate_fraud_amount double
"""
_RESULT_SCHEMA = """
    run_id string, model_name string, full_txns_amount double, full_fraud double, prevented_fraud_loss double,
    baseline_prevented_fraud_loss double
"""


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a single run. ``run_id`` is also used as the split salt."""

    run_id: str
    model_config: str
    validate_fraction: float
    monthly_capacity: int

    @property
    def split(self) -> ValidationSplit:
        """The validation split for this run."""
        return ValidationSplit(self.run_id, self.validate_fraction)


def list_runs(run_configs: DataFrame) -> list[RunConfig]:
    """Collect the run configurations, sorted by run id."""
    settings = run_configs.select(
        "run_id", "model_config", "validate_fraction", "monthly_capacity"
    )
    return [RunConfig(*row) for row in sorted(settings.collect())]


def batch_runs(runs: Sequence[RunConfig]) -> Iterator[Sequence[RunConfig]]:
    """Yield batches of up to ``RUNS_PER_BATCH`` runs to keep the query plan size bounded."""
    return (
        runs[start : start + RUNS_PER_BATCH]
        for start in range(0, len(runs), RUNS_PER_BATCH)
    )


def dataset_stats(labelled: DataFrame, split: ValidationSplit) -> DataFrame:
    """Compute row count, fraud count, fraud rate and maximum amount for training, validation and ``all`` rows."""
    measures = {
        "fraud_count": (F.sum, "is_fraud_flag"),
        "max_amount": (F.max, "transaction_amount"),
    }
    return (
        _with_all_group(aggregate_splits(labelled, [split], (), measures))
        .groupBy("dataset")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("fraud_count").alias("fraud_count"),
            (F.sum("fraud_count") / F.sum("row_count")).alias("fraud_rate"),
            F.max("max_amount").alias("max_amount"),
        )
    )


def review_capacity(
    transactions: DataFrame, split: ValidationSplit, team_capacity: int
) -> DataFrame:
    """Scale the team's monthly review capacity to each subset of a split and compute reviews per transaction."""
    validate_fraction = Fraction(str(split.fraction))
    shares = {
        "all": Fraction(1),
        TRAIN: 1 - validate_fraction,
        VALIDATE: validate_fraction,
    }

    def lookup_by_dataset(values: list) -> Column:
        return map_from_arrays(lit(list(shares)), lit(values))[col("dataset")]

    share = lookup_by_dataset([float(share) for share in shares.values()])
    avg_txn_count = col("row_count") / col("month_count")
    return (
        _with_all_group(
            aggregate_splits(
                review.with_month(transactions), [split], ["month_index"], {}
            )
        )
        .groupBy("dataset")
        .agg(
            F.sum("row_count").alias("row_count"),
            count_distinct("month_index").alias("month_count"),
        )
        .select(
            "dataset",
            share.alias("share"),
            lookup_by_dataset(
                [round(team_capacity * share) for share in shares.values()]
            ).alias("monthly_capacity"),
            col("month_count").cast("int"),
            avg_txn_count.alias("average_txn_count"),
            (team_capacity * share / avg_txn_count).alias("reviews_per_txn"),
        )
    )


def split_balance(
    transactions: DataFrame, reports: DataFrame, runs: Sequence[RunConfig]
) -> DataFrame:
    """Compute monthly row counts, fraud counts and fraud amounts for each run's training and validation sets."""
    labelled = review.with_month(
        review.materialize_ledger_inputs(attach_labels(transactions, reports))
    )
    measures = {
        "fraud_count": (F.sum, "is_fraud_flag"),
        "fraud_pence": (F.sum, col("is_fraud_flag") * pence()),
    }
    metrics = {
        "count": col("row_count"),
        "fraud_count": col("fraud_count"),
        "fraud_amount": pence_to_pounds("fraud_pence"),
    }

    def compute_batch_balance(batch: Sequence[RunConfig]) -> DataFrame:
        split_totals = aggregate_splits(
            labelled, [run.split for run in batch], ["month_index"], measures
        )
        return split_totals.groupBy(col("salt").alias("run_id"), year_month()).agg(
            *(
                sum_where(col("split") == subset, value).alias(f"{subset}_{name}")
                for name, value in metrics.items()
                for subset in (TRAIN, VALIDATE)
            )
        )

    return _union_batch_results(
        transactions.sparkSession, runs, compute_batch_balance, _BALANCE_SCHEMA
    )


def evaluate_runs(
    predictions: DataFrame,
    transactions: DataFrame,
    reports: DataFrame,
    runs: Sequence[RunConfig],
) -> DataFrame:
    """Evaluate precomputed scores on each run's validation set.

    The inputs are joined once for all runs. Returns one row per run and model with scored validation rows.
    """
    events = review.materialize_ledger_inputs(
        review.scored_events(predictions, transactions, reports), "scores"
    )
    events = events.withColumn("_identity", ValidationSplit.identity())
    keys = ["run_id", "capacity", "model_name"]
    capacity = col("capacity")

    def evaluate_batch(batch: Sequence[RunConfig]) -> DataFrame:
        cutoffs = find_split_cutoffs(transactions, [run.split for run in batch])
        settings = [
            (run.run_id, run.monthly_capacity, cutoffs[run.run_id]) for run in batch
        ]
        # Each scored event is hashed once per run, regardless of how many models scored it.
        run_events = events.select(
            "*",
            explode_literal_rows(settings, "run_id string, capacity int, cut string"),
        )
        held_out_events = run_events.filter(
            hash_sort_key(col("_identity"), col("run_id")) <= col("cut")
        )
        scored = review.explode_scores(
            checkpoint_rows(held_out_events.drop("_identity", "cut"))
        )
        max_queue = review.build_review_queue(
            scored, max(run.monthly_capacity for run in batch), keys
        )
        ledger = review.build_ledger_from_queue(
            scored, max_queue.filter(col("review_rank") <= capacity), capacity, keys
        )
        return ledger.groupBy("run_id", "model_name").agg(
            pence_to_pounds(F.sum("txn_pence")).alias("full_txns_amount"),
            pence_to_pounds(F.sum("fraud_pence")).alias("full_fraud"),
            *review.prevention_totals(),
        )

    totals = _union_batch_results(
        transactions.sparkSession, runs, evaluate_batch, _RESULT_SCHEMA
    )
    ratio = try_divide("prevented_fraud_loss", "baseline_prevented_fraud_loss")
    return totals.withColumn("relative_prevented_loss", ratio)


def compare_runs(results: DataFrame, by: str = "model_name") -> DataFrame:
    """Compute the mean and standard deviation, across runs, of fraud prevented relative to random review."""
    ratios = results.select(by, col("relative_prevented_loss").alias("ratio"))
    return _aggregate_mean_and_stddev(ratios, [by], "ratio")


def headline_metrics(results: DataFrame, by: str = "model_name") -> DataFrame:
    """Summarize, across runs, fraud's share of transaction value and its reduction under random and model review."""
    total_fraud = col("full_fraud")
    baseline_prevented = col("baseline_prevented_fraud_loss")
    metrics = [
        try_divide(total_fraud, "full_txns_amount").alias("fraud_share"),
        try_divide(total_fraud - baseline_prevented, "full_txns_amount").alias(
            "share_after_random"
        ),
        try_divide(baseline_prevented, total_fraud).alias("random_reduction"),
        try_divide("prevented_fraud_loss", total_fraud).alias("model_reduction"),
    ]
    return _aggregate_mean_and_stddev(
        results.unpivot(by, metrics, "metric", "value"), [by, "metric"], "value"
    )


def _union_batch_results(
    spark: SparkSession,
    runs: Sequence[RunConfig],
    batch_fn: Callable[[Sequence[RunConfig]], DataFrame],
    schema: str,
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        map(batch_fn, batch_runs(runs)),
        create_local_table(spark, [], schema),
    )


def _with_all_group(split_totals: DataFrame) -> DataFrame:
    return split_totals.withColumn("dataset", explode(array("split", lit("all"))))


def _aggregate_mean_and_stddev(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    stddev = stddev_pop(column)
    return (
        df.filter(col(column).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("run_count"),
            avg(column).alias(f"mean_{column}"),
            when(stddev < _STDDEV_TOLERANCE, 0.0)
            .otherwise(stddev)
            .alias(f"sd_{column}"),
        )
    )
