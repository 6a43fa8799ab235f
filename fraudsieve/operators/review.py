"""Monthly review queues and the fraud losses they prevent.

In each calendar month, the first ``capacity`` transactions in a given sort order are reviewed, and a
reviewed fraud counts as fully prevented. Most reports derive from a small aggregate table, the *ledger*,
which has one row per month (and per model or run) with these columns:

``txn_count``, ``txn_pence``
    count and value of all transactions
``fraud_count``, ``fraud_pence``
    count and value of fraudulent transactions
``reviewed_count``
    count of reviewed transactions
``caught_count``, ``caught_pence``
    count and value of reviewed fraudulent transactions
``random_pence``
    expected fraud value caught by random review at the same capacity
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from fraudsieve import defaults
from fraudsieve.functions.calendar import month_index, year_month
from fraudsieve.functions.hashing import hash_sort_key
from fraudsieve.functions.money import pence, pence_to_pounds, sum_where
from fraudsieve.operators.labels import attach_labels, is_fraud
from fraudsieve.operators.ordering import SortOrder, number_rows, top_k
from fraudsieve.sources.scratch import broadcast_if_small, stored

MODEL_KEYS = ("model_name",)
# Transaction columns required to build a ledger, in addition to the review sort keys.
LEDGER_INPUT_COLUMNS = (
    "event_id",
    "transaction_time",
    "transaction_amount",
    "is_fraud_flag",
)

_NUM_SCORE_BUCKETS = 2**14


def descending_review_order(column: str = "score") -> SortOrder:
    """Return a descending sort order on ``column``, nulls last, with ties broken by lowest event id."""
    return [desc(column), "event_id"]


def with_random_order(df: DataFrame, salt: str = defaults.REVIEW_SALT) -> DataFrame:
    """Add ``random_order``, a sort key for a deterministic pseudo-random review order.

    A column is hashed once per row, whereas a sort expression would be hashed on every comparison.
    """
    return df.withColumn("random_order", hash_sort_key(col("event_id"), salt))


def with_month(df: DataFrame) -> DataFrame:
    """Add ``month_index``, the calendar month of the transaction."""
    return df.withColumn("month_index", month_index())


def collect_scores_by_event(predictions: DataFrame) -> DataFrame:
    """Aggregate predictions to one row per event, with a ``scores`` map from model name to score.

    Duplicates are removed before the single shuffle, and the result is already partitioned for joins on ``event_id``.
    """
    scores = map_from_entries(collect_set(struct("model_name", "score")))
    return predictions.groupBy("event_id").agg(scores.alias("scores"))


def explode_scores(events: DataFrame) -> DataFrame:
    """Explode ``scores`` into one row per event and model, with ``model_name`` and a non-null ``score``."""
    exploded_df = events.select("*", explode("scores").alias("model_name", "score"))
    return exploded_df.filter(isnotnull("score")).drop("scores")


def scored_transactions(predictions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one row per model and scored transaction, dropping duplicate and unmatched predictions."""
    return explode_scores(
        collect_scores_by_event(predictions).join(transactions, "event_id")
    )


def scored_events(
    predictions: DataFrame, transactions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per scored transaction, with its ``scores`` map and fraud label."""
    return attach_labels(
        collect_scores_by_event(predictions).join(transactions, "event_id"), reports
    )


def build_evaluation_frame(
    predictions: DataFrame, transactions: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per model and scored transaction, with its fraud label."""
    return explode_scores(scored_events(predictions, transactions, reports))


def build_review_queue(
    df: DataFrame,
    capacity: int,
    by: Sequence[str] = MODEL_KEYS,
    order: SortOrder | None = None,
) -> DataFrame:
    """Select the rows to review each month, adding ``month_index`` and ``review_rank``.

    Unless ``order`` is given, rows are ranked by descending score and those with a null score are excluded.
    """
    if capacity < 0:
        raise ValueError(f"the monthly capacity cannot be negative: {capacity}")
    eligible = df if order else df.filter(isnotnull("score"))
    return top_k(
        with_month(eligible),
        ["month_index", *by],
        order or descending_review_order(),
        capacity,
        "review_rank",
    )


def filter_review_candidates(
    scored: DataFrame, capacity: int, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Prune rows whose probability is too low to reach their month's queue. The resulting queue is unchanged.

    Rows are counted per score bucket. Once higher buckets fill the queue, lower ones are dropped without sorting.
    ``scored`` is read twice.
    """
    keys = ["month_index", *by]
    bucketed_df = with_month(scored).withColumn(
        "_level", floor(col("score") * _NUM_SCORE_BUCKETS)
    )
    count_above = F.sum("count").over(
        Window.partitionBy(*keys).orderBy(desc("_level"))
    ) - col("count")
    buckets = (
        bucketed_df.groupBy(*keys, "_level")
        .count()
        .withColumn("_above", count_above)
        .filter(col("_above") < capacity)
    )
    cutoffs = buckets.groupBy(*(col(key).alias(f"_{key}") for key in keys)).agg(
        F.min("_level").alias("_floor")
    )
    join_condition = [
        *(col(key).eqNullSafe(col(f"_{key}")) for key in keys),
        col("_level") >= col("_floor"),
    ]
    return bucketed_df.join(
        broadcast_if_small(cutoffs), join_condition, "left_semi"
    ).select(scored.columns)


def build_analyst_queue(
    predictions: DataFrame, transactions: DataFrame, capacity: int
) -> DataFrame:
    """Build each model's review queue with all transaction columns.

    Only transaction ids and timestamps are shuffled. The other columns are joined back for the few selected rows.
    """
    scored = scored_transactions(
        predictions, transactions.select("event_id", "transaction_time")
    )
    queue = build_review_queue(scored, capacity).drop("transaction_time")
    return transactions.join(broadcast_if_small(queue), "event_id")


def rank_monthly(
    df: DataFrame, by: Sequence[str] = MODEL_KEYS, order: SortOrder | None = None
) -> DataFrame:
    """Add ``month_index`` and the monthly ``review_rank`` to every row, whether or not it is reviewed."""
    return number_rows(
        with_month(df),
        ["month_index", *by],
        order or descending_review_order(),
        "review_rank",
    )


def review_outcome(capacity: int) -> Column:
    """Classify each row as ``TP`` (caught fraud), ``FP`` (false alarm), ``FN`` (missed fraud) or ``TN``."""
    is_reviewed = col("review_rank") <= capacity
    return (
        when(is_reviewed & is_fraud(), "TP")
        .when(is_reviewed, "FP")
        .when(is_fraud(), "FN")
        .otherwise("TN")
    )


def prevented_fraud(scored: DataFrame, capacity: int) -> float:
    """Return the fraud value caught by reviewing a single model's top ``capacity`` probabilities each month."""
    queue = build_review_queue(
        filter_review_candidates(scored, capacity, by=()), capacity, by=()
    )
    return queue.agg(pence_to_pounds(sum_where(is_fraud(), pence()))).first()[0]


def review_totals(df: DataFrame, queue: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the ledger counts and sums by ``keys``, where ``queue`` is the reviewed subset of ``df``."""

    def tag_rows(source_df: DataFrame, is_queued: bool) -> DataFrame:
        return source_df.select(
            *keys,
            "is_fraud_flag",
            pence().alias("_pence"),
            lit(is_queued).alias("_queued"),
        )

    is_queued = col("_queued")
    amount = col("_pence")
    is_fraud_txn = ~is_queued & is_fraud()
    is_caught = is_queued & is_fraud()
    return (
        tag_rows(df, False)
        .unionByName(tag_rows(queue, True))
        .groupBy(*keys)
        .agg(
            count_if(~is_queued).alias("txn_count"),
            sum_where(~is_queued, amount).alias("txn_pence"),
            count_if(is_fraud_txn).alias("fraud_count"),
            sum_where(is_fraud_txn, amount).alias("fraud_pence"),
            count_if(is_queued).alias("reviewed_count"),
            count_if(is_caught).alias("caught_count"),
            sum_where(is_caught, amount).alias("caught_pence"),
        )
    )


def expected_random_catch(reviewed_count: Column) -> Column:
    """Return the expected fraud value, in pence, caught by sampling ``reviewed_count`` rows without replacement."""
    return col("fraud_pence") * (reviewed_count / col("txn_count"))


def materialize_ledger_inputs(labelled: DataFrame, *columns: str) -> DataFrame:
    """Materialize the ledger input columns of ``labelled``, plus any extra ``columns``.

    A ledger reads its input twice, for the totals and for the queue. Materializing it avoids
    recomputing the upstream joins and scoring.
    """
    return stored(labelled.select(*dict.fromkeys([*LEDGER_INPUT_COLUMNS, *columns])))


def build_monthly_ledger(
    labelled: DataFrame,
    capacity: int,
    by: Sequence[str] = MODEL_KEYS,
    *,
    probabilities: bool = False,
) -> DataFrame:
    """Build the ledger for reviewing each month's top ``capacity`` scores. Unscored rows still count in the totals.

    Set ``probabilities`` when the scores are probabilities, to apply ``filter_review_candidates`` before sorting.
    """
    df = materialize_ledger_inputs(labelled, *by, "score")
    queue = build_review_queue(
        filter_review_candidates(df, capacity, by) if probabilities else df,
        capacity,
        by,
    )
    return build_ledger_from_queue(df, queue, capacity, by)


def build_ordered_ledger(
    df: DataFrame, capacity: int, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Build the ledger for reviewing each month's first ``capacity`` rows in the given ``order``.

    ``df`` should come from ``materialize_ledger_inputs``.
    """
    return build_ledger_from_queue(
        df, build_review_queue(df, capacity, by, order), capacity, by
    )


def build_ledger_from_queue(
    df: DataFrame, queue: DataFrame, capacity: Column | int, by: Sequence[str]
) -> DataFrame:
    """Build the ledger for a given review queue."""
    totals = review_totals(with_month(df), queue, [*by, "month_index"])
    return totals.withColumn(
        "random_pence", expected_random_catch(least(lit(capacity), "txn_count"))
    )


def missed_pence() -> Column:
    """Return the fraud value missed by a ledger's reviews."""
    return col("fraud_pence") - col("caught_pence")


def random_review_missed_pence() -> Column:
    """Return the expected fraud value missed by random review."""
    return col("fraud_pence") - col("random_pence")


def monthly_losses(ledger: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Report monthly transaction and fraud totals, with the losses under the ledger's reviews and random review."""
    return ledger.select(
        *by,
        year_month(),
        "txn_count",
        pence_to_pounds("txn_pence").alias("txns_sum"),
        "fraud_count",
        (col("fraud_count") / col("txn_count")).alias("fraud_proportion"),
        pence_to_pounds("fraud_pence").alias("full_fraud_sum"),
        pence_to_pounds(missed_pence()).alias("fraud_loss_sum"),
        pence_to_pounds(random_review_missed_pence()).alias(
            "random_investigations_fraud_loss_sum"
        ),
    )


def prevention_totals() -> list[Column]:
    """Return aggregate expressions for the fraud value prevented by a ledger's reviews and by the random baseline."""
    return [
        pence_to_pounds(F.sum("caught_pence")).alias("prevented_fraud_loss"),
        pence_to_pounds(_sum_over_months("random_pence")).alias(
            "baseline_prevented_fraud_loss"
        ),
    ]


def evaluation_summary(
    ledger: DataFrame, capacity: int, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Aggregate a ledger into the eleven evaluation summary fields.

    The primary metric is ``relative_prevented_loss``: the ratio of the fraud value these reviews
    prevent to the value random review prevents. It is null if random review prevents nothing.
    """
    return ledger.groupBy(*by).agg(
        lit(capacity).alias("monthly_investigative_capacity"),
        avg("fraud_count").alias("average_fraud_count"),
        avg("txn_count").alias("average_txn_count"),
        transform(
            sort_array(collect_list("month_index")), lambda m: year_month(m)
        ).alias("month_list"),
        pence_to_pounds(F.sum("txn_pence")).alias("full_txns_amount"),
        pence_to_pounds(F.sum("fraud_pence")).alias("full_fraud"),
        pence_to_pounds(F.sum(missed_pence())).alias("fraud_loss"),
        pence_to_pounds(_sum_over_months(random_review_missed_pence())).alias(
            "baseline_fraud_loss"
        ),
        *prevention_totals(),
        try_divide(F.sum("caught_pence"), _sum_over_months("random_pence")).alias(
            "relative_prevented_loss"
        ),
    )


def mean_loss_reduction(ledger: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Average ``1 - loss / random loss`` over the months with a non-zero loss under random review."""
    reduction = 1 - try_divide(missed_pence(), random_review_missed_pence())
    return ledger.groupBy(*by).agg(
        count(reduction).cast("int").alias("month_count"),
        avg(reduction).alias("mean_loss_reduction"),
    )


def missed_fraud_by_segment(
    df: DataFrame, capacity: int, segments: Sequence[str]
) -> DataFrame:
    """Break down each model's reviews and missed fraud by segment. Review capacity is shared across segments."""
    keys = [*MODEL_KEYS, *segments]
    df = materialize_ledger_inputs(df, *keys, "score")
    return review_totals(df, build_review_queue(df, capacity), keys).select(
        *keys,
        "txn_count",
        "reviewed_count",
        "caught_count",
        pence_to_pounds("caught_pence").alias("prevented_amount"),
        (col("fraud_count") - col("caught_count")).alias("missed_count"),
        pence_to_pounds(missed_pence()).alias("missed_amount"),
    )


def _sum_over_months(fractional_pence: Column | str) -> Column:
    """Sum as fixed-point decimals so that the result does not depend on summation order."""
    value = (
        col(fractional_pence) if isinstance(fractional_pence, str) else fractional_pence
    )
    return F.sum(value.cast("decimal(38, 18)")).cast("double")
