"""Tests that task count scales with table size so that task size stays bounded."""

import re

from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, least, lit, md5

from fraudsieve.operators import audits
from fraudsieve.plans import maintenance
from fraudsieve.schema import FRAUD_REPORTS
from fraudsieve.sources import tables
from fraudsieve.sources.scratch import stored
from tests.support import collect_as_dict, physical_plan, report, table


def test_join_integrity_audit_sizes_each_shuffle_by_row_count(spark, monkeypatch):
    monkeypatch.setattr(audits, "_TASK_ROWS", 10)
    transactions = spark.range(400).select(col("id").alias("event_id"))
    linked_df = spark.range(1500).select(
        least("id", lit(500)).alias("event_id"), (col("id") % 3).alias("value")
    )
    audit_df = audits.audit_join_integrity(transactions, {"linked": linked_df})
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", physical_plan(audit_df)
    )
    assert shuffles == [
        (num_partitions, "REPARTITION_BY_NUM")
        for num_partitions in ("190", "150", "150")
    ]
    assert tuple(audit_df.first()) == ("linked", 1500, 997, 501, 1, 101, 0)


def test_bucket_size_stays_bounded_as_labelled_table_grows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BUCKET_BYTES", 10_000)
    initial_reports, late_reports = (
        table(spark, [report(event_id)], FRAUD_REPORTS) for event_id in ("1", "2")
    )
    for row_count in (6_000, 18_000):
        event_id = col("id").cast("string")
        history = stored(
            spark.range(row_count, numPartitions=2).select(
                event_id.alias("event_id"), md5(event_id).alias("note")
            )
        )
        labelled_table = maintenance.init_labelled_table(
            history, initial_reports, f"{tmp_path}/{row_count}"
        )
        assert (
            labelled_table.read()
            .groupBy(input_file_name())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 700
        )
        maintenance.merge_reports(labelled_table, late_reports)
        assert labelled_table.read().count() == row_count
        assert collect_as_dict(
            labelled_table.read().filter("is_fraud_flag = 1"),
            "event_id",
            "previous_flag",
        ) == {"1": 1, "2": 0}
