"""Tests for output overwrites, scratch storage, and table upserts."""

from itertools import permutations
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit, sha2, when

from fraudsieve.plans import maintenance
from fraudsieve.schema import FRAUD_REPORTS, TRANSACTION_FEED
from fraudsieve.sources import files, scratch
from fraudsieve.sources.tables import write_tables_by_value, write_table
from fraudsieve.sources.upsert_table import UpsertTable
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    at,
    collect_as_dict,
    make_message,
    physical_plan,
    report,
    settings,
    table,
    transaction,
)


def amounts(upsert_table):
    rows = upsert_table.read().collect()
    assert len({row.event_id for row in rows}) == len(rows)
    return {row.event_id: row.transaction_amount for row in rows}


def merge(upsert_table, *messages):
    maintenance.merge_feed(
        upsert_table, table(upsert_table.spark, messages, TRANSACTION_FEED)
    )


@pytest.fixture
def history(spark):
    return table(spark, [transaction("old", amount=1), transaction("kept", amount=2)])


def test_failed_overwrite_preserves_previous_output(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(5).filter(assert_true(col("id") < 4, "stopped").isNull()),
            f"{tmp_path}/out",
        )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_overwrite_backs_up_existing_files(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out/notes.txt").write_text("mine")
    assert write_table(spark.range(3), f"{tmp_path}/out").count() == 3
    assert [
        path.read_text() for path in tmp_path.glob("_out.replaced-*/notes.txt")
    ] == ["mine"]


def test_write_tables_by_value_writes_all_tables_including_empty_ones(spark, tmp_path):
    paths = {"low": f"{tmp_path}/new folder/low", "high": f"{tmp_path}/other/high"}
    for count, expected in [(5, [3, 2]), (2, [2, 0])]:
        write_tables_by_value(
            spark.range(count), when(col("id") < 3, "low").otherwise("high"), paths
        )
        assert [spark.read.parquet(path).count() for path in paths.values()] == expected


def test_read_scans_few_delta_directories_after_many_upserts(spark, tmp_path):
    upsert_table = UpsertTable(spark, f"{tmp_path}/a table", "id")
    upsert_table.replace(
        spark.range(50_000).withColumn("value", sha2(col("id").cast("string"), 512))
    )
    delta_dir_counts = []
    for batch_id in range(1, 101):
        upsert_table.upsert(
            spark.range(batch_id % 7, batch_id % 7 + 1, numPartitions=1).withColumn(
                "value", lit(str(batch_id))
            )
        )
        if batch_id in (63, 64, 100):
            delta_dir_counts.append(
                len(
                    {
                        path.rpartition("/")[0]
                        for path in upsert_table.read().inputFiles()
                    }
                )
                - 1
            )
    assert upsert_table.generation() == 0 and delta_dir_counts == [6, 1, 3]
    assert collect_as_dict(
        upsert_table.read().filter("length(value) < 9"), "id", "value"
    ) == {n % 7: str(n) for n in range(94, 101)}
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("fraudsieve")
    ]


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "job"
        )


def test_broadcasts_only_small_tables(spark, monkeypatch):
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", 50_000)
    with settings(spark, CLUSTER_LIKE_CONFIG):
        lookups = [
            scratch.broadcast_if_small(spark.range(n).select(lit(1).alias("id")))
            for n in (9, 99_999)
        ]
        plans = [physical_plan(spark.range(9).join(lookup, "id")) for lookup in lookups]
    assert ["BroadcastExchange" in plan for plan in plans] == [True, False]


def test_merge_feed_is_order_independent_and_idempotent(history, tmp_path):
    batches = [
        [make_message(1, "old", amount=10), make_message(5, "new", amount=50)],
        [make_message(2, "old", amount=20)],
        [],
    ]
    for index, ordered_batches in enumerate(permutations(batches)):
        upsert_table = maintenance.init_transaction_table(
            history, f"{tmp_path}/{index}"
        )
        for batch in (*ordered_batches, ordered_batches[0]):
            merge(upsert_table, *batch)
        assert amounts(upsert_table) == {"old": 20, "kept": 2, "new": 50}


def test_merge_feed_ignores_stale_message_after_compaction(history, tmp_path):
    upsert_table = maintenance.init_transaction_table(history, str(tmp_path))
    for message_id in range(10, 18):
        merge(upsert_table, make_message(message_id, "old", amount=message_id))
    assert upsert_table.generation() == 1
    merge(
        upsert_table,
        make_message(3, "old", amount=3),
        make_message(-4, "kept", amount=4),
    )
    assert amounts(upsert_table) == {"old": 17, "kept": 4}


def test_merge_and_compaction_are_atomic_and_retryable(history, tmp_path):
    def fail_write(*_):
        raise OSError("stopped")

    upsert_table = maintenance.init_transaction_table(history, str(tmp_path))
    for operation in (
        lambda: merge(upsert_table, make_message(1, "old", amount=10)),
        upsert_table.compact,
    ):
        amounts_before = amounts(upsert_table)
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            OSError, match="stopped"
        ):
            patch.setattr(files, "write_text", fail_write)
            operation()
        assert amounts(upsert_table) == amounts_before
        operation()
        assert amounts(upsert_table) == {"old": 10, "kept": 2}


def test_late_reports_only_set_flags_and_keep_earliest_reported_time(
    spark, history, tmp_path
):
    initial_reports = table(spark, [report("old", "2024-01-05")], FRAUD_REPORTS)
    labelled_table = maintenance.init_labelled_table(
        history, initial_reports, str(tmp_path)
    )
    batches = [
        [report("kept", "2024-03-09"), report("old", None), report("nobody")],
        [report("kept", "2024-03-01")],
    ]
    for batch in [*batches, batches[0], [report("old", "2024-04-01")]]:
        maintenance.merge_reports(labelled_table, table(spark, batch, FRAUD_REPORTS))
    assert collect_as_dict(labelled_table.read(), "event_id", "reported_time") == {
        "old": at("2024-01-05"),
        "kept": at("2024-03-01"),
    }
    assert sorted(
        map(
            tuple,
            labelled_table.read().select("previous_flag", "is_fraud_flag").collect(),
        )
    ) == [(0, 1), (1, 1)]
