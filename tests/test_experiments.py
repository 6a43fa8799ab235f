"""Tests for experiments that train multiple models."""

import hashlib
import json
import math

import numpy as np
import pytest

from fraudsieve.operators.datasets import with_extended_features
from fraudsieve.operators.models import model_config
from fraudsieve.plans import exploration
from fraudsieve.queries import modelling, sql
from fraudsieve.queries.preparation import labelled_history
from fraudsieve.schema import MODEL_FEATURES
from fraudsieve.sources.tables import Tables
from tests.support import (
    to_pandas,
    prevented_fraud,
    run_sql,
    read_source_rows,
    table,
)


@pytest.fixture(scope="module")
def random_prevention(data_dir):
    validate_df = read_source_rows(
        data_dir, "labelled JOIN default_split USING (event_id)"
    ).query("split == 'validate'")
    return prevented_fraud(validate_df.assign(score=0), 120)[1]


@pytest.fixture(scope="module")
def study(spark, data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    tables = Tables(spark, data_dir)
    findings = exploration.explore(tables.transactions, tables.reports, str(output_dir))
    return output_dir, {
        (row.section, row.finding): row.value for row in findings.collect()
    }


def test_config_comparison_includes_runs_with_empty_validation_set(spark, awkward_dir):
    result = to_pandas(modelling.model_config_comparison(spark, awkward_dir)).set_index(
        "run_id"
    )
    assert sorted(result.index) == ["../é", "none", "r|1"]
    assert result.full_fraud["none"] == 0 and np.isnan(
        result.relative_prevented_loss["none"]
    )
    assert result.config_mean["none"] == result.relative_prevented_loss["r|1"]


def test_non_sanity_configs_outperform_random_review(modelled, data_dir):
    result = modelled("model_config_comparison")
    assert (
        len(result.merge(read_source_rows(data_dir, "run_configs")))
        == len(result)
        == 12
    )
    assert (result[result.model_config != "v0.0"].config_mean > 2).all()


def test_forward_selection_picks_best_feature_at_each_step(modelled, random_prevention):
    result = modelled("forward_feature_selection")
    remaining_features = sorted(MODEL_FEATURES)
    for _, candidates in result.groupby("step"):
        assert sorted(candidates.feature) == remaining_features
        best = candidates.sort_values(
            ["prevented_fraud_loss", "feature"], ascending=[False, True]
        ).iloc[0]
        assert candidates[candidates.chosen].feature.tolist() == [best.feature]
        remaining_features.remove(best.feature)
    assert not remaining_features and best.prevented_fraud_loss > 2 * random_prevention
    np.testing.assert_allclose(result.baseline_prevented_fraud_loss, random_prevention)


def test_training_loss_decreases_with_boosting_rounds(modelled, random_prevention):
    curve = modelled("boosting_round_curve").set_index("rounds").sort_index()
    assert curve.index.tolist() == [2, 5, 10, 20, 50]
    assert curve.train_log_loss.is_monotonic_decreasing and curve.train_log_loss[50] > 0
    np.testing.assert_allclose(curve.baseline_prevented_fraud_loss, random_prevention)
    assert curve.prevented_fraud_loss[50] > 2 * random_prevention


def test_exploration_writes_every_reported_section(spark, data_dir, study):
    output_dir, findings = study
    for section in {section for section, _ in findings}:
        assert (
            spark.read.parquet(f"{output_dir}/{section}").count()
            == findings[section, "row_count"]
            > 0
        )
    totals = run_sql(
        data_dir, sql.load_statements()["baseline_loss_totals"]
    ).to_pylist()[0]
    assert findings["loss_totals", "change_pct"] == pytest.approx(totals["change_pct"])


def test_challenger_outperforms_random_review_and_losses_match_stored_scores(
    modelled, spark, data_dir, study
):
    scores = to_pandas(spark.read.parquet(f"{study[0]}/test_scores"))
    losses = (
        modelled("challenger_vs_baseline").groupby("model_name").sum(numeric_only=True)
    )
    test_df = (
        run_sql(data_dir, sql.load_statements()["extended_feature_dataset"])
        .to_pandas()
        .query("is_test_flag == 1")
    )
    for name in ("challenger", "baseline"):
        model_scores = scores[scores.model_name == name]
        assert sorted(model_scores.event_id) == sorted(test_df.event_id)
        prevented_losses = (
            losses.fraud[name] - losses.loc[name, ["loss", "random_fraud_loss"]]
        )
        np.testing.assert_allclose(prevented_losses, prevented_fraud(model_scores, 120))
    assert losses.loss["challenger"] < 0.8 * losses.random_fraud_loss["challenger"]
