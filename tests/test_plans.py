"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from fraudsieve.operators import review, splits
from fraudsieve.queries import evaluation, preparation, profiling, sql, updates
from fraudsieve.sources import scratch
from fraudsieve.sources.tables import Tables, write_bucketed_table
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    executed_plans,
    physical_plan,
    run_sql,
    settings,
)

# Matches any broadcast join except a salted join's hot-key lookup, which is bounded in size.
UNBOUNDED_BROADCAST = r"Broadcast\w+Join (?!\[_hot#)"


@pytest.fixture
def plan_of(spark, tiny_dir):
    with settings(
        spark, {**CLUSTER_LIKE_CONFIG, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield lambda query: physical_plan(query(spark, tiny_dir))


@pytest.fixture
def work_of(spark, tiny_dir):
    """Return a function that runs a query and returns all its executed plans, both intermediate and final."""

    def capture_plans(query):
        with settings(spark, CLUSTER_LIKE_CONFIG), executed_plans(spark) as plans:
            query(spark, tiny_dir).write.format("noop").mode("overwrite").save()
        return "\n".join(plans)

    return capture_plans


def test_evaluation_frame_is_built_lazily(spark, tiny_dir):
    with executed_plans(spark) as plans:
        evaluation.evaluation_frame(spark, tiny_dir)
    assert not plans


@pytest.mark.parametrize(
    "query", [evaluation.monthly_fraud_loss, evaluation.capacity_sweep]
)
def test_loss_queries_join_scores_and_labels_once_each(work_of, query):
    assert len(re.findall(r"Join \[event_id", work_of(query))) == 2


def test_both_splits_are_written_in_one_scan_after_computing_cutoff(work_of):
    plans = work_of(preparation.build_model_dataset)
    assert len(re.findall(r"transactions\.parquet.*ReadSchema: struct<\w", plans)) == 2


def test_merge_snapshots_history_and_rereads_it_once_without_shuffle(work_of, plan_of):
    plans = work_of(updates.merge_transaction_feed)
    assert len(re.findall(r"FileScan .*(transactions\.parquet|/snapshot)", plans)) == 2
    read_plan = plan_of(updates.merge_transaction_feed)
    assert "Bucketed: true" in read_plan and read_plan.count("Exchange") == 1


def test_approx_quantiles_do_not_coalesce_partitions(plan_of):
    assert "Coalesce" not in plan_of(profiling.approx_class_quantiles)


def test_review_queues_apply_window_group_limit_before_each_shuffle(plan_of):
    assert (
        len(
            re.findall(
                r"WindowGroupLimit .*Partial", plan_of(evaluation.monthly_fraud_loss)
            )
        )
        == 2
    )


def test_evaluation_prunes_unused_columns(work_of, tiny_dir):
    read_schemas = re.findall(
        rf"{tiny_dir}.*ReadSchema: struct<(.*)>", work_of(evaluation.monthly_fraud_loss)
    )
    read_columns = set(re.findall(r"(\w+):", " ".join(read_schemas)))
    assert read_columns == {
        "event_id",
        "model_name",
        "score",
        "transaction_time",
        "transaction_amount",
        "reported_time",
    }


def test_split_filter_needs_no_shuffle_sort_or_window(plan_of):
    def get_train_split(spark, data_dir):
        transactions = Tables(spark, data_dir).transactions
        return transactions.filter(
            ~splits.is_held_out(transactions, splits.ValidationSplit())
        )

    assert not re.search("Exchange|Sort|Window", plan_of(get_train_split))


def test_sample_filter_is_applied_to_both_sides_of_label_join(plan_of):
    assert (
        len(
            re.findall(
                r"\+- Filter .*xxhash64", plan_of(preparation.transaction_sample)
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        preparation.enriched_transactions,
        evaluation.monthly_fraud_loss,
        evaluation.capacity_sweep,
        profiling.category_profile,
        profiling.report_lag,
        profiling.merchant_activity_after_report,
    ],
)
def test_plan_has_no_unbounded_broadcast_cartesian_product_or_python_udf(
    plan_of, query
):
    assert not re.search(f"{UNBOUNDED_BROADCAST}|Cartesian|Python", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        preparation.csv_rejected_lines,
        evaluation.review_outcomes,
        evaluation.cutoff_policy_backtest,
        updates.merge_transaction_feed,
    ],
)
def test_lookups_over_broadcast_threshold_use_shuffle_join_with_same_result(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 0)
    with settings(spark, CLUSTER_LIKE_CONFIG):
        result = query(spark, awkward_dir)
        assert not re.search(UNBOUNDED_BROADCAST, physical_plan(result))
        assert_same_rows(
            result.toArrow(),
            run_sql(awkward_dir, sql.load_statements()[query.__name__]),
        )


def test_evaluation_frame_joins_bucketed_tables_without_shuffle(
    spark, tiny_dir, plan_of, tmp_path
):
    tables = Tables(spark, tiny_dir)
    names = ("predictions", "transactions", "fraud_reports")
    bucketed_dfs = [
        write_bucketed_table(
            tables.read(name), f"bucketed_{name}", f"{tmp_path}/{name}", 4
        )
        for name in names
    ]
    assert "Exchange" not in plan_of(
        lambda *_: review.build_evaluation_frame(*bucketed_dfs)
    )
    unbucketed_df = review.build_evaluation_frame(*map(tables.read, names))
    assert_same_rows(
        review.build_evaluation_frame(*bucketed_dfs).toArrow(), unbucketed_df.toArrow()
    )
