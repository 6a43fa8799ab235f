"""Builders of small inputs, and plain-Python ways to check results."""

import hashlib
import json
from contextlib import contextmanager
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from fraudsieve import schema
from fraudsieve.queries.sql import prepend_shared_ctes
from fraudsieve.session import map_concurrently
from fraudsieve.sources.tables import SCHEMAS

# Makes small test data take the plans of a large cluster: many partitions and no automatic broadcast.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, values):
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def at(text):
    return None if text is None else datetime.fromisoformat(text)


def transaction(event_id, time="2023-05-09 14:03:27", amount=10.0, **values):
    return {
        "event_id": event_id,
        "transaction_time": at(time),
        "account_number": "account",
        "merchant_id": "merchant",
        "mcc": "0579",
        "merchant_country": "907",
        "merchant_zip": "AB1",
        "pos_entry_mode": "05",
        "transaction_amount": float(amount),
        "available_cash": 500.0,
        **values,
    }


def make_message(message_id, event_id, received="2024-03-01", **values):
    return {
        **transaction(event_id, **values),
        "message_id": message_id,
        "received_time": at(received),
    }


def report(event_id, time="2024-01-01"):
    return {"event_id": event_id, "reported_time": at(time)}


def make_prediction(event_id, score, model_name="model"):
    return {"event_id": event_id, "model_name": model_name, "score": score}


def to_arrow_table(rows, table_schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def table(spark, rows, table_schema=schema.TRANSACTIONS):
    return spark.createDataFrame(to_arrow_table(rows, table_schema), table_schema)


def to_pandas(frame):
    return frame.toArrow().to_pandas()


def collect_as_dict(frame, key, value):
    return {row[key]: row[value] for row in frame.collect()}


class ConcurrentQueryResults:
    """The rows of several queries, by name. Running them at the same time saves minutes.

    A query's error is raised when its rows are asked for, so that it fails only its own tests.
    """

    def __init__(self, spark, folder, queries):
        def outcome(query):
            try:
                return query(spark, folder).toArrow()
            except Exception as error:
                return error

        outcomes = map_concurrently(spark, outcome, queries, parallelism=4)
        self._outcomes = {
            query.__name__: result for query, result in zip(queries, outcomes)
        }

    def __getitem__(self, name):
        if isinstance(self._outcomes[name], Exception):
            raise self._outcomes[name]
        return self._outcomes[name]


def read_json_lines(folder):
    return [
        json.loads(line)
        for part in sorted(folder.glob("*.json"))
        for line in part.read_text().splitlines()
    ]


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def read_source_rows(folder, source):
    """The rows of an input table, or of one of the SQL statements' shared subqueries."""
    return run_sql(folder, prepend_shared_ctes(f"SELECT * FROM {source}")).to_pandas()


def assert_same_rows(actual, expected):
    """Two Arrow tables have the same columns, types and rows, in any order and up to rounding."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        rows.sort_by([(f.name, "ascending") for f in fields])
        for rows in (actual, expected)
    )
    for field in fields:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().to_pylist() == right.is_null().to_pylist(), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        else:
            assert left.to_pylist() == right.to_pylist(), field.name


def event_ids_in_hash_order(rows, salt):
    """The event ids of some transactions in the order of their validation split."""

    def key(row):
        text = f"{row['transaction_time']:%Y-%m-%d %H:%M:%S}|{row['event_id']}|{salt}"
        return hashlib.md5(text.encode()).hexdigest()

    return [row["event_id"] for row in sorted(rows, key=key)]


def roc_auc(scored):
    ranks = scored["score"].rank()
    fraud = scored["is_fraud_flag"] == 1
    return (ranks[fraud].sum() - fraud.sum() * (fraud.sum() + 1) / 2) / (
        fraud.sum() * (~fraud).sum()
    )


def prevented_fraud(scored, capacity):
    """The fraud value among each month's highest scores, and its expectation under random review."""
    ranked = scored.sort_values(["score", "event_id"], ascending=[False, True])
    value = ranked["is_fraud_flag"] * ranked["transaction_amount"]
    months = value.groupby(pd.to_datetime(ranked["transaction_time"]).dt.to_period("M"))
    return (
        months.head(capacity).sum(),
        (months.sum() * months.size().clip(upper=capacity) / months.size()).sum(),
    )


def simulate_executor_loss(spark):
    environment = spark._jvm.org.apache.spark.SparkEnv.get()
    environment.mapOutputTracker().removeOutputsOnExecutor(environment.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        environment.blockManager().removeRdd(rdd_id)


def physical_plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Gathers the final physical plan of everything that runs inside the block."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList()

    earlier = executions()
    last = -1 if earlier.isEmpty() else earlier.last().executionId()
    with settings(
        spark,
        {
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    ):
        yield plans
    newest_first = executions().reverseIterator()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last
    ):
        plans.insert(
            0, execution.physicalPlanDescription().partition("== Initial Plan ==")[0]
        )
