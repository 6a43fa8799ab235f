"""Shared fixtures for the Spark session, the supplied datasets and a small edge-case dataset."""

import os

import pytest

from fraudsieve.queries import modelling, updates
from fraudsieve.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import ConcurrentQueryResults


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with DST to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "Europe/London",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def modelled(spark, data_dir):
    """Return a function that fetches a modelling query's result by name as a pandas DataFrame.

    Queries run on the supplied tables, with the slowest submitted first.
    """
    queries = [
        modelling.forward_feature_selection,
        modelling.boosting_round_curve,
        modelling.model_config_comparison,
        modelling.challenger_vs_baseline,
        modelling.train_sanity_model,
        modelling.train_default_model,
        modelling.train_class_weighted_model,
        modelling.train_amount_weighted_model,
        modelling.score_transactions,
        modelling.score_new_transactions,
        modelling.out_of_time_backtest,
        updates.stream_score_feed,
    ]
    results = ConcurrentQueryResults(spark, data_dir, queries)
    return lambda name: results[name].to_pandas()
