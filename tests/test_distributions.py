"""Check histograms, credible bands, samples and sketches against exact results computed in pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from fraudsieve.functions.beta import beta_quantile
from fraudsieve.operators import histograms, labels, sketches
from fraudsieve.queries import evaluation, preparation, profiling
from fraudsieve.schema import CATEGORICAL_COLUMNS, FRAUD_REPORTS, MONEY_COLUMNS
from fraudsieve.sources.tables import Tables
from tests.support import to_pandas, read_source_rows, table, transaction


@pytest.fixture
def labelled(any_dir):
    return read_source_rows(any_dir, "labelled")


def assert_credible_band(lower, upper, counts):
    counts = counts.to_numpy(float)
    for quantile, bounds in ((0.05, lower), (0.95, upper)):
        np.testing.assert_allclose(
            bounds,
            beta_quantile(quantile, counts + 1, counts.sum() - counts + 1),
            rtol=1e-12,
        )


def assert_histogram(result, feature, values, fraud_flags, edges):
    for flag in (0, 1):
        bins = result[
            (result.feature == feature) & (result.is_fraud_flag == flag)
        ].sort_values("bin")
        assert bins["bin"].tolist() == list(range(len(edges) - 1))
        assert (
            bins.row_count.tolist()
            == np.histogram(values[fraud_flags == flag].dropna(), edges)[0].tolist()
        )
        assert_credible_band(bins.lower_share, bins.upper_share, bins.row_count)
    return bins


def is_within_rank_tolerance(value, sorted_values, target_rank, tolerance):
    return (
        np.abs(np.flatnonzero(sorted_values == value) + 1 - target_rank).min()
        <= tolerance
    )


def test_periodic_histogram(spark, any_dir, labelled):
    result = to_pandas(profiling.periodic_class_histogram(spark, any_dir))
    time = labelled.transaction_time.dt
    time_parts = [
        time.month,
        time.day,
        (time.dayofweek + 1) % 7,
        time.hour,
        time.minute,
        time.second,
    ]
    for feature, values in zip(histograms.PERIODIC_FEATURES, time_parts, strict=True):
        assert_histogram(
            result, feature, values, labelled.is_fraud_flag, np.arange(values.max() + 2)
        )


def test_continuous_histogram(spark, any_dir, labelled):
    result = to_pandas(profiling.continuous_class_histogram(spark, any_dir))
    for feature in MONEY_COLUMNS:
        edges, step = np.linspace(
            labelled[feature].min() - 1e-6,
            labelled[feature].max() + 1e-6,
            100,
            retstep=True,
        )
        bins = assert_histogram(
            result, feature, labelled[feature], labelled.is_fraud_flag, edges
        )
        np.testing.assert_allclose(bins.bin_mid, edges[:-1] + step / 2)


def test_histogram_handles_single_value_single_class_and_all_null_feature(spark):
    df = labels.attach_labels(
        table(spark, [transaction("e", available_cash=None)]),
        table(spark, [], FRAUD_REPORTS),
    )
    result = to_pandas(histograms.continuous_histogram(df))
    assert (set(result.feature), len(result)) == ({"transaction_amount"}, 198)
    assert result[result.row_count > 0][["is_fraud_flag", "bin"]].values.tolist() == [
        [0, 49]
    ]
    np.testing.assert_allclose(result[result.is_fraud_flag == 1].upper_share, 0.95)


def test_category_class_bands(spark, any_dir, labelled):
    result = to_pandas(profiling.category_class_bands(spark, any_dir)).fillna(
        {"category": "<null>"}
    )
    for feature in CATEGORICAL_COLUMNS:
        expected = pd.crosstab(
            labelled[feature].fillna("<null>"), labelled.is_fraud_flag
        )
        bands = result[result.feature == feature].set_index("category").sort_index()
        assert bands.distinct_per_cat_count.to_dict() == expected.sum(axis=1).to_dict()
        for flag, name in enumerate(["non_target", "target"]):
            assert bands[f"{name}_count"].to_dict() == expected[flag].to_dict()
            assert_credible_band(
                bands[f"{name}_lower"], bands[f"{name}_upper"], bands[f"{name}_count"]
            )


def test_sampling_rate_is_uniform_across_months_and_classes(spark, any_dir, labelled):
    sample = to_pandas(preparation.transaction_sample(spark, any_dir))
    assert (
        len(sample.merge(labelled, on=list(sample.columns)))
        == len(sample)
        == sample.event_id.nunique()
    )
    in_sample = labelled.event_id.isin(sample.event_id)
    for _, group in [
        (None, in_sample),
        *in_sample.groupby(labelled.year_month),
        *in_sample.groupby(labelled.is_fraud_flag),
    ]:
        assert (
            abs(group.sum() - 0.05 * len(group))
            <= 4 * math.sqrt(0.0475 * len(group)) + 1
        )


def test_sampling_is_independent_of_data_layout(spark, tiny_dir):
    df = Tables(spark, tiny_dir).transactions.select("event_id")
    reordered_df = spark.createDataFrame(
        df.toArrow().sort_by([("event_id", "descending")])
    )
    assert sorted(labels.sample_events(df, 0.2).collect()) == sorted(
        labels.sample_events(reordered_df, 0.2).collect()
    )


def test_label_coverage(spark, any_dir, labelled):
    sampled_count, reported_count, percentage = profiling.label_coverage(
        spark, any_dir
    ).first()
    for count, total in [
        (sampled_count, len(labelled)),
        (reported_count, labelled.is_fraud_flag.sum()),
    ]:
        assert abs(count - 0.1 * total) <= 4 * math.sqrt(0.09 * total)
    assert percentage == pytest.approx(100 * reported_count / sampled_count)


def test_estimated_cardinalities(spark, any_dir, labelled):
    periods = {"all": labelled, **dict(iter(labelled.groupby("year_month")))}
    result = profiling.approx_category_cardinality(spark, any_dir).collect()
    assert len(result) == len(periods) * len(CATEGORICAL_COLUMNS)
    for row in result:
        values = periods[row.period][row.feature]
        assert row.value_count == values.count()
        assert abs(row.category_estimate - values.nunique()) <= 0.03 * values.nunique()


def test_frequent_categories(spark, any_dir, labelled):
    result = to_pandas(profiling.approx_frequent_categories(spark, any_dir))
    for feature in CATEGORICAL_COLUMNS:
        shares = labelled[feature].value_counts() / len(labelled)
        estimates = result[result.feature == feature].set_index(
            "category"
        ).estimated_count / len(labelled)
        assert (
            set(shares[shares >= 0.01].index)
            <= set(estimates.index)
            <= set(shares[shares >= 0.005].index)
        )
        assert (estimates - shares[estimates.index]).abs().max() <= 0.002


def test_sketches_handle_all_null_and_empty_input(spark):
    df = table(spark, [transaction("e", mcc=None)])
    assert {
        tuple(row[2:]) for row in sketches.monthly_cardinality(df, ["mcc"]).collect()
    } == {(0, 0)}
    assert sketches.frequent_categories(df, ["mcc"]).collect() == []
    assert sketches.frequent_categories(table(spark, [])).collect() == []


def test_class_quantiles(spark, any_dir, labelled):
    result = profiling.approx_class_quantiles(spark, any_dir).collect()
    assert len(result) == 2 * 2 * 7
    for row in result:
        values = np.sort(
            labelled[labelled.is_fraud_flag == row.is_fraud_flag][row.feature].dropna()
        )
        assert row.value_count == len(values)
        assert is_within_rank_tolerance(
            row.estimate,
            values,
            len(values) * row.percentile / 100,
            0.001 * len(values) + 1,
        )


def test_approx_precision_recall(spark, any_dir):
    result = to_pandas(evaluation.approx_precision_recall(spark, any_dir))
    for model_name, scored_pdf in read_source_rows(any_dir, "scored").groupby(
        "model_name"
    ):
        points = result[result.model_name == model_name].sort_values("recall_pct")
        fraud_scores = np.sort(scored_pdf.score[scored_pdf.is_fraud_flag == 1])[::-1]
        assert points.recall_pct.tolist() == list(range(1, 101))
        assert points.threshold.is_monotonic_decreasing
        for point in points.itertuples():
            target_rank = len(fraud_scores) * point.recall_pct / 100
            assert is_within_rank_tolerance(
                point.threshold,
                fraud_scores,
                target_rank,
                0.005 * len(fraud_scores) + 1,
            )
            true_positives = (fraud_scores >= point.threshold).sum()
            assert point.recall == pytest.approx(true_positives / len(fraud_scores))
            assert point.precision == pytest.approx(
                true_positives / (scored_pdf.score >= point.threshold).sum()
            )
