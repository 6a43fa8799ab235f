"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fraudsieve.operators.models import model_config
from fraudsieve.plans.scoring import Scorer
from fraudsieve.queries import sql
from fraudsieve.queries.preparation import labelled_history
from fraudsieve.sources.tables import SCHEMAS, Tables, stream_table
from fraudsieve.streaming.feed import (
    FeedIngest,
    FeedLabelling,
    FeedQuality,
    FeedScoring,
)
from fraudsieve.streaming.lookup import EventLookup
from fraudsieve.streaming.reviews import LiveFraudLosses, LiveReviewQueues
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    executed_plans,
    report,
    roc_auc,
    run_sql,
    read_source_rows,
)


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Run a job on shuffled tables split into three files each, simulating a crash after the second.

    The crash is the worst case: a micro-batch has been written but not yet committed to the checkpoint.
    """

    def run_job(job_class, stream_names, *static_args):
        job = job_class(spark, f"{tmp_path}/job")
        chunks_by_table = {}
        for name in stream_names:
            rows = pq.read_table(tables.path(name))
            shuffled_indices = np.random.default_rng(0).permutation(len(rows))
            chunks_by_table[name] = [
                rows.take(indices) for indices in np.array_split(shuffled_indices, 3)
            ]
            (tmp_path / name).mkdir()

        def write_and_process_chunks(*chunk_indices):
            for name in stream_names:
                for index in chunk_indices:
                    pq.write_table(
                        chunks_by_table[name][index],
                        tmp_path / name / f"{index}.parquet",
                    )
            streams = [
                stream_table(spark, f"{tmp_path}/{name}", SCHEMAS[name], batch_bytes=1)
                for name in stream_names
            ]
            query = job.start(*streams, *static_args)
            query.awaitTermination()
            return [progress["batchId"] for progress in query.recentProgress]

        assert write_and_process_chunks(0, 1) == [0, 1]
        for commit_file in ("1", ".1.crc"):
            (tmp_path / "job/progress/commits" / commit_file).unlink()
        assert write_and_process_chunks(2) == [1, 2]
        return job.result().toArrow()

    return run_job


@pytest.fixture
def expected(awkward_dir):
    return lambda name: run_sql(awkward_dir, sql.load_statements()[name])


def test_feed_ingest(deliver, expected):
    assert_same_rows(
        deliver(FeedIngest, ["transaction_feed"]), expected("stream_ingest_feed")
    )


def test_feed_labelling(deliver, expected):
    assert_same_rows(
        deliver(FeedLabelling, ["transaction_feed", "fraud_reports"]),
        expected("stream_label_join"),
    )


def test_feed_quality(deliver, expected, tables):
    result = deliver(FeedQuality, ["transaction_feed"], tables.read("entry_modes"))
    assert_same_rows(result, expected("stream_feed_quality"))


def test_review_queues(deliver, expected, tables):
    result = deliver(LiveReviewQueues, ["predictions"], tables.transactions, 120)
    assert_same_rows(result, expected("stream_review_queue"))


def test_fraud_losses(deliver, expected, tables):
    result = deliver(
        LiveFraudLosses, ["fraud_reports"], tables.predictions, tables.transactions, 120
    )
    assert_same_rows(result, expected("stream_monthly_fraud_loss"))


def test_lookup_reads_only_partitions_matching_batch(spark, tables, tmp_path):
    EventLookup.store(
        tables.transactions, f"{tmp_path}/events", tables.transactions.count()
    )
    batch_df = tables.transactions.orderBy("event_id").limit(2)
    pruned_df = EventLookup.load(spark, f"{tmp_path}/events").near(batch_df)
    assert pruned_df.join(batch_df, "event_id").count() == 2
    assert pruned_df.count() < tables.transactions.count() / 8


@pytest.mark.parametrize("job_class", [LiveReviewQueues, LiveFraudLosses])
def test_subsequent_small_batch_does_not_scan_static_tables(
    spark, tables, tmp_path, job_class
):
    name = "predictions" if job_class is LiveReviewQueues else "fraud_reports"
    static_dfs = (
        [tables.transactions]
        if job_class is LiveReviewQueues
        else [tables.predictions, tables.transactions]
    )
    (tmp_path / name).mkdir()
    for index, prediction in enumerate(tables.predictions.take(2)):
        single_row_table = to_arrow_table(
            [{**prediction.asDict(), **report(prediction.event_id)}], SCHEMAS[name]
        )
        pq.write_table(single_row_table, tmp_path / name / f"{index}.parquet")
        with executed_plans(spark) as plans:
            stream = stream_table(spark, f"{tmp_path}/{name}", SCHEMAS[name])
            job_class(spark, f"{tmp_path}/job").start(
                stream, *static_dfs, 120
            ).awaitTermination()
    assert tables.folder not in "".join(plans)
    partition_filters = re.findall(
        r"FileScan .*/job/(?:events|reviews)\].*PartitionFilters: \[(.*?)\]",
        "\n".join(plans),
    )
    assert partition_filters and all(
        re.search(r"part#\d+ = \d+", condition) for condition in partition_filters
    )


def test_feed_scoring_matches_batch_scores(spark, deliver, tables, tmp_path):
    scorer = Scorer.fit(labelled_history(spark, tables.folder), model_config("v0.0"))
    scorer.save(f"{tmp_path}/scorer")
    result = deliver(FeedScoring, ["transaction_feed"], f"{tmp_path}/scorer")
    assert set(result["status"].to_pylist()) == {"scored", "unseen_mode"}
    assert_same_rows(
        result,
        scorer.score(tables.feed.distinct()).select(result.column_names).toArrow(),
    )


def test_feed_scoring_covers_all_messages_and_meets_auc_threshold(modelled, data_dir):
    result = modelled("stream_score_feed")
    assert sorted(result.message_id) == sorted(
        set(read_source_rows(data_dir, "transaction_feed").message_id)
    )
    fraud_event_ids = read_source_rows(data_dir, "fraud_reports").dropna().event_id
    assert (
        roc_auc(
            result.assign(is_fraud_flag=result.event_id.isin(fraud_event_ids)).dropna()
        )
        >= 0.7
    )
