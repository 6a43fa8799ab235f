"""Tests for exact hash splits, checked against a pure-Python hash-and-sort reference."""

import pytest
from pyspark.sql import functions as F

from fraudsieve.operators import splits
from fraudsieve.operators.splits import ExperimentSplit, ValidationSplit
from tests.awkward_tables import generate_transactions
from tests.support import (
    collect_as_dict,
    event_ids_in_hash_order,
    settings,
    table,
    transaction,
)

ROWS = generate_transactions(2_000)


def held_out_ids(df, split):
    return {row.event_id for row in df.filter(splits.is_held_out(df, split)).collect()}


@pytest.mark.parametrize(
    ("row_count", "fraction", "held_out"),
    [(0, 0.3, 0), (3, 0.3, 0), (10, 0.3, 3), (100, 0.29, 28), (2_000, 0.999, 1_998)],
)
def test_first_rows_in_hash_order_are_held_out(spark, row_count, fraction, held_out):
    rows = ROWS[:row_count]
    expected = event_ids_in_hash_order(rows, "salt")[:held_out]
    assert held_out_ids(table(spark, rows), ValidationSplit("salt", fraction)) == set(
        expected
    )


def test_split_is_independent_of_row_order_partitioning_and_time_zone(spark):
    expected = set(event_ids_in_hash_order(ROWS, "42fish")[:600])
    with settings(spark, {"spark.sql.session.timeZone": "Australia/Lord_Howe"}):
        assert (
            held_out_ids(table(spark, ROWS[::-1]).repartition(5), ValidationSplit())
            == expected
        )


@pytest.mark.parametrize(
    "part", [slice(0, 400), slice(-400, None)], ids=["low hashes", "high hashes"]
)
def test_split_subset_can_be_split_again_with_same_salt(spark, part):
    """The subset's hashes are heavily skewed, so the cutoff falls outside the initial search range."""
    ordered_ids = event_ids_in_hash_order(ROWS, "salt")[part]
    df = table(spark, [row for row in ROWS if row["event_id"] in ordered_ids])
    split = ValidationSplit("salt", 0.5)
    assert held_out_ids(df, split) == set(ordered_ids[:200])
    split_stats = splits.aggregate_splits(
        df, [split], [], {"last_id": (F.max, "event_id")}
    )
    assert collect_as_dict(split_stats, "split", "row_count") == {
        "train": 200,
        "validate": 200,
    }
    assert collect_as_dict(split_stats, "split", "last_id") == {
        "train": max(ordered_ids[200:]),
        "validate": max(ordered_ids[:200]),
    }


def test_split_rejects_null_event_ids(spark):
    with pytest.raises(ValueError, match="without an event id"):
        held_out_ids(table(spark, [transaction(None)] * 10), ValidationSplit())


@pytest.mark.parametrize(
    ("row_count", "flagged"), [(0, 0), (3, 0), (10, 2), (11, 3), (1_000, 299)]
)
def test_experiment_split_holds_out_strictly_less_than_its_fraction(row_count, flagged):
    assert ExperimentSplit().held_out_count(row_count) == flagged


@pytest.mark.parametrize("fraction", [-0.2, 0, 1, 1.5, float("nan")])
def test_fraction_outside_open_unit_interval_is_rejected(fraction):
    with pytest.raises(ValueError, match="fraction"):
        splits.create_validation_split("salt", fraction)


@pytest.mark.parametrize("fraction", [-0.5, -1])
def test_negative_sentinel_fraction_disables_split(fraction):
    assert splits.create_validation_split("salt", fraction) is None
