"""Tests that results stay correct after executors lose their shuffle output and cached data."""

import pytest

from fraudsieve.queries import evaluation, preparation, sql
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    simulate_executor_loss,
    run_sql,
    settings,
)


@pytest.mark.parametrize(
    "query",
    [
        evaluation.monthly_fraud_loss,
        evaluation.review_outcomes,
        evaluation.precision_recall_curve,
        preparation.hash_split_transactions,
    ],
)
def test_queries_using_partition_ids_recompute_deterministically(
    spark, awkward_dir, query
):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        result = query(spark, awkward_dir)
        result.collect()
        simulate_executor_loss(spark)
        assert_same_rows(
            result.toArrow(),
            run_sql(awkward_dir, sql.load_statements()[query.__name__]),
        )
