"""Tests of reports against hand-calculated results for eight transactions and two models.

The hash order of the events is ``dbgefach`` for the default split, ``dgbhaecf`` for
run r1, ``cegafbdh`` for run r2, and ``bdchfega`` for the random review.
"""

import pytest

from fraudsieve.operators import baselines, capacity, policies, review, runs
from fraudsieve.queries import evaluation, preparation, profiling
from fraudsieve.schema import RUN_CONFIGS
from fraudsieve.sources.tables import Tables
from tests.awkward_tables import write_tables
from tests.support import (
    at,
    event_ids_in_hash_order,
    make_message,
    make_prediction,
    report,
    table,
    transaction,
)

# Event ID, time, amount, available cash, merchant ID, zip, entry mode, and scores from models x and y.
ROWS = [
    ("a", "2023-01-05 09:00", 100, 500.0, "m1", "AB1", "05", 0.9, 0.1),
    ("b", "2023-01-10 12:00", 20, 20.0, "m1", None, "05", 0.8, 0.9),
    ("c", "2023-01-20 08:00", 50, 25.0, "m1", "0", "81", 0.3, 0.8),
    ("d", "2023-01-31 23:00", 30, None, "m2", None, "05", 0.1, 0.2),
    ("e", "2023-02-01 10:00", 200, 50.0, "m2", None, "81", 0.85, 0.1),
    ("f", "2023-02-06 11:00", 400, 500.0, "m1", "AB1", "05", 0.95, 0.7),
    ("g", "2023-02-07 12:00", 10, 500.0, None, "AB1", "05", 0.9, 0.6),
    ("h", "2023-02-08 13:00", 40, 500.0, "m3", "", "77", 0.05, None),
]
# Events a, c and e are fraudulent.
REPORTS = [
    ("a", "2023-01-05"),
    ("a", "2023-01-05"),
    ("b", None),
    ("c", "2023-02-01"),
    ("c", "2023-06-01"),
    ("e", "2023-01-31"),
    ("nobody", "2023-01-01"),
]
TRANSACTIONS = [
    transaction(
        event_id,
        time,
        amount,
        available_cash=cash,
        merchant_id=merchant,
        merchant_zip=zip_code,
        pos_entry_mode=mode,
    )
    for event_id, time, amount, cash, merchant, zip_code, mode, *_ in ROWS
]


def make_run_config(run_id, fraction, monthly_capacity):
    return dict(
        zip(RUN_CONFIGS.fieldNames(), (run_id, "v0.0", fraction, monthly_capacity))
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    predictions = [
        make_prediction(row[0], score, model)
        for row in ROWS
        for model, score in zip("xy", row[-2:])
        if score
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        transactions=TRANSACTIONS,
        fraud_reports=[report(*row) for row in REPORTS],
        predictions=[*predictions, predictions[0], make_prediction("nobody", 1.0, "x")],
        transaction_feed=[
            make_message(1, "a", merchant_id="m1"),
            make_message(1, "a", merchant_id="m1"),
            make_message(2, "new", "2024-03-02", merchant_id="m9"),
            make_message(3, "new", "2024-03-03", merchant_id="m9", pos_entry_mode="5"),
        ],
        run_configs=[make_run_config("r1", 0.75, 1), make_run_config("r2", 0.5, 2)],
        entry_modes=[
            {"pos_entry_mode": code, "mode_name": f"mode {code}"}
            for code in ("05", "81", "99")
        ],
    )


@pytest.fixture(scope="module")
def ask(spark, folder):
    return lambda query: query(spark, folder)


@pytest.fixture(scope="module")
def frame(ask):
    return ask(evaluation.evaluation_frame)


@pytest.fixture(scope="module")
def random_ledger(ask):
    return baselines.hash_review_ledger(ask(preparation.labelled_history), 3)


def assert_rows(result, *expected):
    def round_row(row):
        return tuple(
            round(float(value), 9) if type(value) in (int, float) else value
            for value in row
        )

    assert sorted(map(round_row, result.collect()), key=repr) == sorted(
        map(round_row, expected), key=repr
    )


def test_queue_overlap(frame):
    assert_rows(policies.queue_overlap(frame, 2), ("x", "y", 3, 1, 1, 0, 100, 50))


def test_cutoff_policy_can_catch_fraud_outside_top_k_or_raise_no_alerts(frame):
    result = policies.backtest_cutoff_policy(frame, 2)
    assert_rows(
        result, ("x", "2023_2", 0.8, 3, 2, 200, 0), ("y", "2023_2", 0.8, 0, 0, 0, 0)
    )


def test_capacity_sweep(frame):
    result = capacity.capacity_sweep(frame, 3).filter("model_name = 'x'")
    assert_rows(
        result,
        ("x", 1, 2, 1, 100, 87.5),
        ("x", 2, 4, 1, 100, 175),
        ("x", 3, 6, 3, 350, 262.5),
    )


def test_missed_fraud_by_segment(ask):
    tables = ask(Tables)
    evaluation_df = review.build_evaluation_frame(
        tables.predictions.filter("model_name = 'x'"),
        tables.transactions,
        tables.reports,
    )
    assert_rows(
        review.missed_fraud_by_segment(evaluation_df, 2, ["pos_entry_mode"]),
        ("x", "05", 5, 4, 1, 100, 0, 0),
        ("x", "81", 2, 0, 0, 0, 2, 250),
        ("x", "77", 1, 0, 0, 0, 0, 0),
    )


def test_lift_curves_exclude_events_not_scored_by_all_models(ask):
    result = (
        ask(evaluation.model_lift_curves).filter("model_name = 'x'").drop("model_name")
    )
    points = [
        (0.95, 0, 0),
        (0.9, 1 / 3, 7 / 9),
        (0.85, 2 / 3, 7 / 6),
        (0.8, 2 / 3, 14 / 15),
        (0.3, 1, 7 / 6),
    ]
    assert_rows(result, *points, (0.1, 1, 1))


def test_run_results(ask):
    assert_rows(
        ask(evaluation.run_results),
        ("r1", "x", 400, 300, 100, 100, 1),
        ("r1", "y", 360, 300, 0, 400 / 3, 0),
        ("r2", "x", 360, 350, 350, 350, 1),
        ("r2", "y", 360, 350, 350, 350, 1),
    )


def test_run_comparison(ask):
    assert_rows(ask(evaluation.run_comparison), ("x", 2, 1, 0), ("y", 2, 0.5, 0.5))


def test_final_metrics(ask):
    assert_rows(
        ask(evaluation.final_metrics).filter("model_name = 'x'"),
        ("x", "fraud_share", 2, 31 / 36, 1 / 9),
        ("x", "share_after_random", 2, 1 / 4, 1 / 4),
        ("x", "random_reduction", 2, 2 / 3, 1 / 3),
        ("x", "model_reduction", 2, 2 / 3, 1 / 3),
    )


@pytest.mark.parametrize("count", [0, 1_001])
def test_evaluates_any_number_of_runs(spark, ask, count):
    tables = ask(Tables)
    run_ids = [f"run {n}" for n in range(count)]
    run_configs = runs.list_runs(
        table(
            spark, [make_run_config(run_id, 0.5, 1) for run_id in run_ids], RUN_CONFIGS
        )
    )
    amount_by_event = {row[0]: row[2] for row in ROWS}
    validation_ids = {
        run_id: event_ids_in_hash_order(TRANSACTIONS, run_id)[:4] for run_id in run_ids
    }
    expected = [
        (
            run_id,
            sum(
                amount_by_event[event_id]
                for event_id in validation_ids[run_id]
                if event_id in "ace"
            ),
        )
        for run_id in run_ids
    ]

    results = runs.evaluate_runs(
        tables.predictions, tables.transactions, tables.reports, run_configs
    )
    assert_rows(
        results.filter("model_name = 'x'").select("run_id", "full_fraud"), *expected
    )
    balance_df = runs.split_balance(tables.transactions, tables.reports, run_configs)
    assert_rows(balance_df.groupBy("run_id").sum("validate_fraud_amount"), *expected)


def test_random_review_monthly_summary(random_ledger):
    result = baselines.hash_review_months(random_ledger)
    assert_rows(
        result,
        (2023, 1, 4, 200, 150, 100, 2, 1, 2, 0),
        (2023, 2, 4, 650, 200, 0, 1, 1, 2, 1),
    )


def test_random_review_ranks(ask):
    result = ask(evaluation.hash_review_outcomes).select(
        "event_id", "review_rank", "txn_classification"
    )
    assert_rows(
        result, *zip("bdcahfeg", [1, 2, 3, 4] * 2, "FP FP TP TP FP FP TP FP".split())
    )


def test_loss_fractions(random_ledger):
    assert_rows(
        baselines.loss_fractions(random_ledger),
        (0, 75, 50, 0.25),
        (1, 400 / 13, 0, 0.25),
    )


def test_loss_totals(random_ledger):
    assert_rows(baselines.loss_totals(random_ledger), (350, 100, -250, -500 / 7))


def test_amount_baseline_reviews_largest_transaction(ask):
    result = baselines.evaluate_amount_baseline(ask(preparation.labelled_history), 1)
    assert_rows(
        result, ("2023_1", 4, 150, 100, 37.5, 8 / 3), ("2023_2", 4, 200, 0, 50, 0)
    )


def test_review_capacity(ask):
    expected = [
        ("all", 1, 400, 2, 4, 100),
        ("train", 0.7, 280, 2, 3, 280 / 3),
        ("validate", 0.3, 120, 1, 2, 60),
    ]
    assert_rows(ask(evaluation.review_capacity), *expected)


def test_dataset_stats(ask):
    expected = [
        ("all", 8, 3, 3 / 8, 400),
        ("train", 6, 3, 0.5, 400),
        ("validate", 2, 0, 0, 30),
    ]
    assert_rows(ask(preparation.dataset_stats), *expected)


def test_split_balance(ask):
    assert_rows(
        ask(preparation.split_balance),
        ("r1", "2023_1", 1, 3, 1, 1, 50, 100),
        ("r1", "2023_2", 1, 3, 0, 1, 0, 200),
        ("r2", "2023_1", 2, 2, 0, 2, 0, 150),
        ("r2", "2023_2", 2, 2, 0, 1, 0, 200),
    )


def test_missingness_excludes_empty_strings_and_zeros(ask):
    result = ask(profiling.missingness_profile).filter("missing_count > 0")
    assert_rows(
        result,
        ("merchant_id", 8, 1, 12.5),
        ("merchant_zip", 8, 3, 37.5),
        ("available_cash", 8, 1, 12.5),
    )


def filter_merchant_feature(df):
    return df.filter("feature = 'merchant_id'").drop("feature")


def test_category_profile(ask):
    expected = [("m1", 4, 6), ("m2", 2, 2), ("m3", 1, 1), ("m9", 1, 2), (None, 1, 1)]
    assert_rows(filter_merchant_feature(ask(profiling.category_profile)), *expected)


def test_category_cardinality(ask):
    result = ask(profiling.category_cardinality).filter("category_count != 1")
    assert_rows(result, ("merchant_id", 3), ("merchant_zip", 3), ("pos_entry_mode", 3))


def test_category_size_histogram(ask):
    result = filter_merchant_feature(ask(profiling.category_size_histogram))
    assert result.count() == 20
    assert_rows(
        result.filter("category_count > 0"),
        (0, 1, 1.15, 2),
        (6, 1.9, 2.05, 1),
        (19, 3.85, 4, 1),
    )


def test_top_categories(ask):
    assert_rows(
        filter_merchant_feature(ask(profiling.top_categories)),
        (1, "m1", 4),
        (2, "m2", 2),
        (3, None, 1),
        (4, "m3", 1),
    )


def test_class_separation(ask):
    expected = [
        ("pos_entry_mode", 3, 2 / 3),
        ("txn_month", 2, 4 / 15),
        ("mcc", 1, 0),
        ("txn_hour", 7, 1),
    ]
    result = ask(profiling.feature_class_separation)
    assert_rows(
        result.filter(result.feature.isin([row[0] for row in expected])), *expected
    )


def test_entry_mode_audit(ask):
    assert_rows(
        ask(profiling.entry_mode_audit),
        ("05", "mode 05", True, 5, 1, 100, 0.2),
        ("81", "mode 81", True, 2, 2, 250, 1),
        ("99", "mode 99", True, 0, 0, 0, None),
        ("77", None, False, 1, 0, 0, 0),
    )


def test_missing_zip_fraud(ask):
    assert_rows(
        ask(profiling.missing_zip_fraud),
        ("present", "05", 3, 1, 1, 1 / 3),
        ("present", "77", 1, 1, 0, 0),
        ("absent", "05", 2, 2, 0, 0),
        ("absent", "81", 1, 1, 1, 1),
        ("zero", "81", 1, 1, 1, 1),
    )


def test_join_integrity(ask):
    assert_rows(
        ask(profiling.link_integrity_audit),
        ("fraud_reports", 7, 1, 5, 1, 1, 4),
        ("predictions", 17, 1, 9, 7, 1, 0),
        ("transaction_feed", 4, 1, 2, 1, 1, 7),
    )


def test_report_lag_audit(ask):
    assert_rows(ask(profiling.report_lag_audit), (3, 2, 1, -34, 280))


def test_earliest_frauds(ask):
    assert_rows(
        ask(profiling.earliest_frauds),
        (1, "a", at("2023-01-05 09:00"), at("2023-01-05"), 100),
        (2, "c", at("2023-01-20 08:00"), at("2023-02-01"), 50),
        (3, "e", at("2023-02-01 10:00"), at("2023-01-31"), 200),
    )


def test_label_maturity(ask):
    january_df = (
        ask(profiling.label_maturity).filter("year_month = '2023_1'").drop("year_month")
    )
    half_reported_rows = [(days, 2, 150, 1, 100, 0.5) for days in (0, 7)]
    assert_rows(
        january_df,
        *half_reported_rows,
        *((days, 2, 150, 2, 150, 1) for days in (30, 60, 90)),
    )


def test_over_limit_fraud_bands_have_inclusive_upper_bounds(ask):
    assert_rows(
        ask(profiling.over_limit_fraud),
        ("2023_1", "within", 2, 120, 1, 100, 0.5),
        ("2023_1", "over", 1, 50, 1, 50, 1),
        ("2023_1", "unknown", 1, 30, 0, 0, 0),
        ("2023_2", "within", 3, 450, 0, 0, 0),
        ("2023_2", "far_over", 1, 200, 1, 200, 1),
    )


def test_merchant_activity_starts_day_after_report(ask):
    result = ask(profiling.merchant_activity_after_report)
    assert_rows(
        result,
        ("m1", 2, at("2023-01-05"), 1, 50, 2, 420),
        ("m2", 1, at("2023-01-31"), 1, 200, 0, 0),
    )


def test_encoding_violations(ask):
    result = ask(preparation.encoding_violations)
    assert_rows(
        result,
        ("merchant_id", "m9", 1, at("2024-03-02")),
        ("pos_entry_mode", "5", 1, at("2024-03-03")),
    )
