"""Tests for fitting, saving and applying categorical encodings, and for the datasets built with them."""

import json
import re

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, isnull, spark_partition_id

from fraudsieve.operators import encoding
from fraudsieve.operators.datasets import build_model_dataset
from fraudsieve.operators.skew import salted_join
from fraudsieve.plans import maintenance, stages
from fraudsieve.schema import CATEGORICAL_COLUMNS, HEADER_TO_COLUMN, FRAUD_REPORTS
from fraudsieve.sources import dictionaries
from fraudsieve.sources.scratch import checkpoint_rows
from tests.awkward_tables import generate_transactions
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    assert_same_rows,
    collect_as_dict,
    physical_plan,
    settings,
    table,
    transaction,
)

ENTRY_MODE_FEATURES = ["pos_entry_mode"]


def make_entry_mode_table(spark, modes):
    return table(
        spark,
        [transaction(f"e{n}", pos_entry_mode=mode) for n, mode in enumerate(modes)],
    )


@pytest.fixture(scope="module")
def history(spark):
    return table(spark, generate_transactions(1_200))


@pytest.fixture(scope="module")
def dictionary(history):
    return checkpoint_rows(encoding.fit_encoding(history, CATEGORICAL_COLUMNS))


@pytest.mark.parametrize(
    ("modes", "expected"),
    [
        ("abacba", {"a": 3 / 6, "b": 5 / 6, "c": 1.0}),
        ("ba", {"a": 0.5, "b": 1.0}),
        ([None, "NULL", "", " "], {"NULL": 0.5, "": 0.75, " ": 1.0}),
        (["\U0001d410", "\uff31"], {"\uff31": 0.5, "\U0001d410": 1.0}),
    ],
)
def test_fit_encoding_returns_expected_values(spark, modes, expected):
    assert (
        collect_as_dict(
            encoding.fit_encoding(
                make_entry_mode_table(spark, modes), ENTRY_MODE_FEATURES
            ),
            "category",
            "encoded",
        )
        == expected
    )


def test_empty_feature_list_raises(spark, history, tmp_path):
    with pytest.raises(ValueError, match="at least one feature"):
        stages.fit_dictionary(spark, history, [], f"{tmp_path}/dictionary.json")


def test_json_dictionary_is_saved_as_single_nested_object(spark, tmp_path):
    stages.fit_dictionary(
        spark,
        make_entry_mode_table(spark, "aaab"),
        [*ENTRY_MODE_FEATURES, "mcc"],
        f"{tmp_path}/dictionary.json",
    )
    saved = json.loads((tmp_path / "dictionary.json").read_text())
    assert saved == {"mcc": {"0579": 1.0}, "pos_entry_mode": {"a": 0.75, "b": 1.0}}


@pytest.mark.parametrize("name", ["dictionary.json", "dictionary"])
def test_dictionary_round_trips_exactly(spark, dictionary, tmp_path, name):
    dictionaries.save_dictionary(dictionary, f"{tmp_path}/{name}")
    loaded_df = dictionaries.load_dictionary(spark, f"{tmp_path}/{name}")
    assert sorted(loaded_df.drop("row_count").collect()) == sorted(
        dictionary.drop("row_count").collect()
    )


def test_oversized_json_dictionary_raises_instead_of_truncating(
    dictionary, tmp_path, monkeypatch
):
    monkeypatch.setattr(dictionaries, "MAX_JSON_ENTRIES", 10)
    with pytest.raises(ValueError, match="Parquet"):
        dictionaries.save_dictionary(dictionary, f"{tmp_path}/dictionary.json")
    assert not list(tmp_path.iterdir())


def test_shuffle_join_encoding_matches_broadcast_encoding(history, dictionary):
    shuffled_df = encoding.apply_encoding(
        history, dictionary, CATEGORICAL_COLUMNS, broadcast_bytes=0
    )
    assert_same_rows(
        shuffled_df.toArrow(),
        encoding.apply_encoding(history, dictionary, CATEGORICAL_COLUMNS).toArrow(),
    )


@pytest.mark.parametrize("case", ["counted", "json", "long", "unseen"])
def test_hot_key_is_spread_across_shuffle_partitions(spark, tmp_path, case):
    hot_key = "m" * (2_000 if case == "long" else 1)
    history_df = table(
        spark,
        [
            transaction(f"e{n}", merchant_id=f"m{n}" if n % 3 else hot_key)
            for n in range(1_200)
        ],
    )
    train_df = (
        history_df.filter(col("merchant_id") != hot_key)
        if case == "unseen"
        else history_df
    )
    path = f"{tmp_path}/dictionary{'.json' * (case == 'json')}"
    stages.fit_dictionary(spark, train_df, ["merchant_id"], path)
    dictionary = dictionaries.load_dictionary(spark, path)
    with settings(spark, CLUSTER_LIKE_CONFIG):
        encoded_df = encoding.apply_encoding(
            history_df,
            dictionary,
            ["merchant_id"],
            allow_unseen=True,
            broadcast_bytes=0,
        )
        partition_sizes = collect_as_dict(
            encoded_df.groupBy(spark_partition_id().alias("task")).count(),
            "task",
            "count",
        )
    assert max(partition_sizes.values()) < 1_200 / 4


@pytest.mark.parametrize("broadcast_bytes", [0, 100, 10**6])
def test_broadcasting_frequent_values_preserves_results(spark, broadcast_bytes):
    values = [None] * 5 + ["NULL", "", "", "", "a", "a", "A", " ", "\u00e9", "e\u0301"]
    pairs = [(merchant, mode) for merchant in values for mode in values[3:]]
    train_df = table(
        spark,
        [
            transaction(mode, merchant_id=merchant, pos_entry_mode=mode)
            for merchant, mode in pairs
        ],
    )
    features = ["merchant_id", "mcc", *ENTRY_MODE_FEATURES]
    df = train_df.union(make_entry_mode_table(spark, ["never", None]))
    dictionary = checkpoint_rows(encoding.fit_encoding(train_df, features))
    options = {"broadcast_bytes": broadcast_bytes, "fitted_on_rows": True}
    assert_same_rows(
        encoding.apply_encoding(
            df, dictionary, features, allow_unseen=True, **options
        ).toArrow(),
        encoding.apply_encoding(df, dictionary, features, allow_unseen=True).toArrow(),
    )
    with pytest.raises(
        SparkRuntimeException, match="pos_entry_mode lacks the value 'never'"
    ):
        encoding.apply_encoding(
            df, dictionary, ENTRY_MODE_FEATURES, **options
        ).collect()
    with pytest.raises(ValueError, match="no encoding dictionary for merchant_zip"):
        encoding.apply_encoding(df, dictionary, ["merchant_zip"], **options)
    assert encoding.apply_encoding(
        df.limit(0), dictionary.limit(0), features, **options
    ).isEmpty()


@pytest.mark.parametrize(
    ("broadcast_bytes", "common"), [(32, ""), (70, "a"), (100, "abc")]
)
def test_shuffles_only_rows_with_non_broadcast_values(
    spark, monkeypatch, broadcast_bytes, common
):
    modes, shuffled_modes = "aaaabbccdefg", []

    def spy_salted_join(df, *args):
        shuffled_modes.extend(row.pos_entry_mode for row in df.collect())
        return salted_join(df, *args)

    monkeypatch.setattr(encoding, "salted_join", spy_salted_join)
    df = make_entry_mode_table(spark, modes)
    dictionary = checkpoint_rows(encoding.fit_encoding(df, ENTRY_MODE_FEATURES))
    with settings(spark, CLUSTER_LIKE_CONFIG):
        encoded_df = encoding.apply_encoding(
            df,
            dictionary,
            ENTRY_MODE_FEATURES,
            broadcast_bytes=broadcast_bytes,
            fitted_on_rows=True,
        )
        assert (
            len(
                re.findall(
                    r"Exchange hashpartitioning\(_category", physical_plan(encoded_df)
                )
            )
            == 2
        )
    assert sorted(shuffled_modes) == [mode for mode in modes if mode not in common]


def test_dictionary_counts_mitigate_null_skew_without_changing_encodings(spark):
    df = make_entry_mode_table(spark, [None] * 1_000 + ["NULL", "", "05", "05"] * 50)
    dictionary = checkpoint_rows(encoding.fit_encoding(df, ENTRY_MODE_FEATURES))
    df = df.union(make_entry_mode_table(spark, [None, "never"]))
    with settings(spark, CLUSTER_LIKE_CONFIG):
        encoded_df = encoding.unpivot_and_encode(
            df, dictionary, ENTRY_MODE_FEATURES, ["event_id"], fitted_on_rows=True
        )
        partition_sizes = collect_as_dict(
            encoded_df.groupBy(spark_partition_id().alias("task")).count(),
            "task",
            "count",
        )
        assert_same_rows(
            encoded_df.toArrow(),
            encoding.unpivot_and_encode(
                df, dictionary, ENTRY_MODE_FEATURES, ["event_id"]
            ).toArrow(),
        )
    assert max(partition_sizes.values()) < 1_200 / 4


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_unseen_value_raises_unless_allowed(spark, dictionary, broadcast_bytes):
    df = make_entry_mode_table(spark, ["05", "never"])
    with pytest.raises(
        SparkRuntimeException, match="pos_entry_mode lacks the value 'never'"
    ):
        encoding.apply_encoding(
            df, dictionary, ENTRY_MODE_FEATURES, broadcast_bytes=broadcast_bytes
        ).collect()
    encoded_df = encoding.apply_encoding(
        df,
        dictionary,
        ENTRY_MODE_FEATURES,
        allow_unseen=True,
        broadcast_bytes=broadcast_bytes,
    )
    assert [
        row.event_id for row in encoded_df.filter(isnull("pos_entry_mode")).collect()
    ] == ["e1"]


def test_string_feature_requires_dictionary(history, dictionary):
    for incomplete_dictionary in (None, dictionary.filter(col("feature") == "mcc")):
        with pytest.raises(
            ValueError, match="no encoding dictionary for pos_entry_mode"
        ):
            build_model_dataset(history, None, incomplete_dictionary)


def test_missing_labels_mean_unknown_and_empty_labels_mean_non_fraud(
    spark, history, dictionary
):
    for reports_df, expected_flag in [(None, -1), (table(spark, [], FRAUD_REPORTS), 0)]:
        flag_counts_df = (
            build_model_dataset(history, reports_df, dictionary)
            .groupBy("is_fraud_flag")
            .count()
        )
        assert collect_as_dict(flag_counts_df, "is_fraud_flag", "count") == {
            expected_flag: 1_200
        }


def test_tables_and_dictionaries_accept_export_header_names(spark, tmp_path):
    column_to_header = {column: header for header, column in HEADER_TO_COLUMN.items()}
    make_entry_mode_table(spark, "ab").withColumnsRenamed(
        column_to_header
    ).write.parquet(f"{tmp_path}/transactions")
    (tmp_path / "modes.json").write_text('{"posEntryMode": {"a": 0.5, "b": 1}}')
    paths = f"{tmp_path}/transactions", f"{tmp_path}/dataset"
    dataset = stages.build_dataset(spark, *paths, dictionary=f"{tmp_path}/modes.json")
    assert collect_as_dict(dataset, "event_id", "pos_entry_mode") == {
        "e0": 0.5,
        "e1": 1.0,
    }


def test_refresh_matches_full_refit_and_preserves_old_version(spark, tmp_path):
    old_path = f"{tmp_path}/old"
    new_path = f"{tmp_path}/new"
    stages.fit_dictionary(
        spark, make_entry_mode_table(spark, "aab"), ENTRY_MODE_FEATURES, old_path
    )
    changes_df = maintenance.refresh_dictionary(
        old_path, make_entry_mode_table(spark, "bbc"), ENTRY_MODE_FEATURES, new_path
    )
    assert collect_as_dict(changes_df, "category", "new_encoded") == {
        "b": 3 / 6,
        "a": 5 / 6,
        "c": 1.0,
    }
    assert collect_as_dict(
        dictionaries.load_dictionary(spark, old_path), "category", "encoded"
    ) == {"a": 2 / 3, "b": 1.0}
    with pytest.raises(ValueError, match="new path"):
        maintenance.refresh_dictionary(
            old_path, make_entry_mode_table(spark, "c"), ENTRY_MODE_FEATURES, old_path
        )
