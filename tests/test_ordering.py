"""Tests for row numbering, running totals and top-k, checked against a pure-Python reference."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc

from fraudsieve.operators.ordering import (
    get_latest_per_key,
    number_rows,
    running_totals,
    top_k,
)
from fraudsieve.sources.tables import create_local_table
from tests.support import CLUSTER_LIKE_CONFIG, collect_as_dict, settings

_draw = random.Random(0)
# Skewed data: one hot key holds most rows, and most of those have tied scores.
ROWS = [
    (
        f"id{n}",
        _draw.choice(["hot"] * 5 + ["a", "b"]),
        _draw.choice([0.5, 0.5, _draw.random()]),
        _draw.randint(-9, 9),
    )
    for n in range(2_000)
] + [("lone", "c", 0.0, 1)]
RANKED_ROWS = sorted(ROWS, key=lambda row: (-row[2], row[0]))
RANKED_ROWS_BY_GROUP = {
    team: [row for row in RANKED_ROWS if row[1] == team]
    for team in ("hot", "a", "b", "c")
}


@pytest.fixture(params=[{}, CLUSTER_LIKE_CONFIG], ids=["one slice", "many slices"])
def rows(spark, request):
    with settings(spark, request.param):
        yield create_local_table(
            spark, ROWS, "id string, team string, score double, value bigint"
        ).distinct()


def sort_columns():
    return [desc("score"), "id"]


def test_number_rows(rows):
    expected = {
        row[0]: rank
        for group in RANKED_ROWS_BY_GROUP.values()
        for rank, row in enumerate(group, start=1)
    }
    assert (
        collect_as_dict(
            number_rows(rows, ["team"], sort_columns(), "rank"), "id", "rank"
        )
        == expected
    )


def test_number_rows_without_groups(rows):
    expected = {row[0]: rank for rank, row in enumerate(sorted(ROWS), start=1)}
    assert (
        collect_as_dict(number_rows(rows, [], ["id"], "rank"), "id", "rank") == expected
    )


def test_running_totals(rows):
    result = running_totals(rows, ["team"], sort_columns(), ["value"])
    expected = {
        row[0]: total
        for group in RANKED_ROWS_BY_GROUP.values()
        for row, total in zip(group, accumulate(row[3] for row in group))
    }
    assert collect_as_dict(result, "id", "running_value") == expected
    assert collect_as_dict(result, "team", "total_value") == {
        team: sum(row[3] for row in group)
        for team, group in RANKED_ROWS_BY_GROUP.items()
    }


@pytest.mark.parametrize("limit", [0, 7, 1_200])
def test_top_k(rows, limit):
    expected = {
        row[0]: rank
        for group in RANKED_ROWS_BY_GROUP.values()
        for rank, row in enumerate(group[:limit], start=1)
    }
    assert (
        collect_as_dict(
            top_k(rows, ["team"], sort_columns(), limit, "rank"), "id", "rank"
        )
        == expected
    )


def test_empty_input_returns_empty_result(rows):
    empty_df = rows.filter(col("score") > 2)
    assert number_rows(empty_df, ["team"], sort_columns(), "rank").isEmpty()
    assert running_totals(empty_df, ["team"], sort_columns(), ["value"]).isEmpty()


def test_get_latest_per_key_preserves_nulls(spark):
    versions = create_local_table(
        spark,
        [("a", 1, "x"), ("a", 2, None), ("a", None, "y")],
        "id string, no int, text string",
    )
    assert [
        tuple(row) for row in get_latest_per_key(versions, ["id"], ["no"]).collect()
    ] == [("a", 2, None)]
