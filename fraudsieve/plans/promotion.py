"""Retrain on new feed data and promote the candidate model only if it outperforms the incumbent.

Promotions are recorded in numbered files under ``<folder>/live``; the latest points to the live scorer. A run
records the winner as its final step, so an interrupted run never promotes its candidate. Older scorers stay loadable.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from fraudsieve import defaults
from fraudsieve.operators import review
from fraudsieve.operators.labels import attach_labels
from fraudsieve.operators.splits import ValidationSplit, is_held_out
from fraudsieve.operators.versions import with_change_type
from fraudsieve.operators.weights import ClassBalance
from fraudsieve.plans.maintenance import merge_feed, init_transaction_table
from fraudsieve.plans.scoring import Scorer
from fraudsieve.schema import MODEL_INPUTS
from fraudsieve.session import map_concurrently
from fraudsieve.sources import files
from fraudsieve.sources.scratch import new_scratch_folder, stored
from fraudsieve.sources.tables import create_local_table, write_table

INCUMBENT, CANDIDATE = "incumbent", "candidate"

_DECISION_SCHEMA = """
    model_name string, train_count long, train_fraud_count long, unscored_count long, prevented_fraud_loss double,
    baseline_prevented_fraud_loss double, live boolean
"""


def _list_promotion_records(spark: SparkSession, folder: str) -> list[str]:
    return [
        f"{folder}/live/{name}"
        for name in files.list_names(spark, f"{folder}/live")
        if name.isdigit()
    ]


def get_live_scorer_path(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the live dictionary and model, or None if no scorer has been promoted."""
    records = _list_promotion_records(spark, folder)
    return files.read_text(spark, records[-1]) if records else None


def promote_scorer(spark: SparkSession, folder: str, scorer_path: str) -> None:
    """Record a saved scorer as the live one."""
    if get_live_scorer_path(spark, folder) != scorer_path:
        files.write_text(
            spark,
            f"{folder}/live/{len(_list_promotion_records(spark, folder)):09d}",
            scorer_path,
        )


def _build_current_dataset(
    history: DataFrame, feed: DataFrame, reports: DataFrame
) -> DataFrame:
    table = init_transaction_table(
        history, new_scratch_folder(history.sparkSession, "history")
    )
    merge_feed(table, feed)
    labelled_df = attach_labels(with_change_type(table.read_with_snapshot()), reports)
    return stored(
        labelled_df.select("event_id", *MODEL_INPUTS, "is_fraud_flag", "change_kind")
    )


def retrain_and_promote(
    history: DataFrame,
    feed: DataFrame,
    reports: DataFrame,
    folder: str,
    incumbent: str | None = None,
    capacity: int = defaults.VALIDATE_CAPACITY,
) -> DataFrame:
    """Train a candidate on the merged history and feed, and compare it with the incumbent on held-out new events.

    ``incumbent`` is the path of a scorer trained on ``history``, by default the live one. The candidate is
    promoted only if its reviews prevent more fraud loss. Rows whose entry mode is missing from a model's
    dictionary are not scored or reviewed by that model. The candidate, both models' ``holdout_scores`` and the
    ``decision`` are written to a new folder ``<folder>/contest-<id>``. Returns the decision, one row per model.
    """
    spark = history.sparkSession
    if not (incumbent := incumbent or get_live_scorer_path(spark, folder)):
        raise ValueError(f"name a saved incumbent, for nothing is live in {folder}")
    run_folder = f"{folder}/contest-{uuid.uuid4().hex[:12]}"
    scorer_paths = {INCUMBENT: incumbent, CANDIDATE: f"{run_folder}/{CANDIDATE}"}
    scorers = {INCUMBENT: Scorer.load(spark, incumbent)}
    promote_scorer(spark, folder, incumbent)

    current_df = _build_current_dataset(history, feed, reports)
    is_new = col("change_kind") == "inserted"
    in_holdout = is_new & is_held_out(current_df.filter(is_new), ValidationSplit())
    training_sets = {
        INCUMBENT: attach_labels(history, reports),
        CANDIDATE: current_df.filter(~in_holdout),
    }
    Scorer.fit(training_sets[CANDIDATE]).save(scorer_paths[CANDIDATE])
    scorers[CANDIDATE] = Scorer.load(spark, scorer_paths[CANDIDATE])

    scored_dfs = (
        scorer.score(current_df.filter(in_holdout)).select(
            lit(name).alias("model_name"), *review.LEDGER_INPUT_COLUMNS, "score"
        )
        for name, scorer in scorers.items()
    )
    scores = write_table(
        reduce(DataFrame.union, scored_dfs), f"{run_folder}/holdout_scores"
    )

    def compute_metrics(name: str) -> tuple:
        model_scores = scores.filter(col("model_name") == name)
        balance = ClassBalance.of(training_sets[name])
        totals = (
            review.build_monthly_ledger(model_scores, capacity, by=())
            .agg(*review.prevention_totals())
            .fillna(0.0)
            .first()
        )
        return (
            balance.row_count,
            balance.fraud_count,
            model_scores.filter(isnull("score")).count(),
            *totals,
        )

    results = dict(
        zip(scorer_paths, map_concurrently(spark, compute_metrics, scorer_paths))
    )
    prevented_pence = {
        name: round(100 * prevented_loss)
        for name, (*_, prevented_loss, _) in results.items()
    }
    winner = (
        CANDIDATE
        if prevented_pence[CANDIDATE] > prevented_pence[INCUMBENT]
        else INCUMBENT
    )
    rows = [(name, *result, name == winner) for name, result in results.items()]
    decision = write_table(
        create_local_table(spark, rows, _DECISION_SCHEMA), f"{run_folder}/decision"
    )
    promote_scorer(spark, folder, scorer_paths[winner])
    return decision
