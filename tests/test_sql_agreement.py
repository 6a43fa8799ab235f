"""Parity tests: every query with a reference SQL statement must match DuckDB's result for that statement."""

import pytest

from fraudsieve.queries import evaluation, preparation, profiling, sql, updates
from tests.awkward_tables import write_tables
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    ConcurrentQueryResults,
    assert_same_rows,
    make_message,
    make_prediction,
    run_sql,
    settings,
    transaction,
)

STATEMENTS = sql.load_statements()
QUERIES = [
    getattr(module, name)
    for module in (updates, preparation, evaluation, profiling)
    for name in STATEMENTS
    if hasattr(module, name)
]


@pytest.fixture(scope="module")
def supplied_results(spark, data_dir):
    return ConcurrentQueryResults(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        return ConcurrentQueryResults(spark, awkward_dir, QUERIES)


@pytest.fixture(scope="module")
def lone_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("lone"),
        transactions=[transaction("e", amount=0)],
        predictions=[
            make_prediction("e", 0.5),
            make_prediction("nobody", 0.5, "other"),
        ],
        transaction_feed=[make_message(1, "e", amount=0)],
        run_configs=[
            {
                "run_id": "r",
                "model_config": "v0.0",
                "validate_fraction": 0.5,
                "monthly_capacity": 1,
            }
        ],
    )


@pytest.fixture(scope="module")
def lone_results(spark, lone_dir):
    return ConcurrentQueryResults(spark, lone_dir, QUERIES)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_supplied_tables(supplied_results, data_dir, name):
    assert_same_rows(supplied_results[name], run_sql(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables_with_cluster_config(
    awkward_results, awkward_dir, name
):
    assert_same_rows(awkward_results[name], run_sql(awkward_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", sorted(set(STATEMENTS) - {"training_weights"}))
def test_matches_sql_on_single_zero_amount_non_fraud_transaction(
    lone_results, lone_dir, name
):
    assert_same_rows(lone_results[name], run_sql(lone_dir, STATEMENTS[name]))


def test_training_weights_require_at_least_one_fraud_row(lone_results):
    with pytest.raises(ValueError, match="no fraud"):
        lone_results["training_weights"]
