"""Exploratory data analysis as a single job. Each result is written as a table for plotting."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from fraudsieve import defaults
from fraudsieve.operators import baselines, curves, histograms, lags, profiles, review
from fraudsieve.operators.datasets import build_experiment_dataset
from fraudsieve.operators.labels import enrich_transactions, sample_events
from fraudsieve.plans.experiments import (
    monthly_test_losses,
    score_challenger_and_baseline,
)
from fraudsieve.schema import TRANSACTION_COLUMNS
from fraudsieve.session import map_concurrently, run_parallel_jobs
from fraudsieve.sources.tables import create_local_table, write_table

# (section name, metric name, metric value)
Finding = tuple[str, str, float | None]


@dataclass(frozen=True)
class _Section:
    """One result table of the analysis and the aggregates that summarize it."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    findings: Mapping[str, Column] = field(default_factory=dict)


def explore(
    transactions: DataFrame,
    reports: DataFrame,
    destination: str,
    *,
    baseline_capacity: int = defaults.TRAIN_CAPACITY,
    test_capacity: int = defaults.VALIDATE_CAPACITY,
) -> DataFrame:
    """Run the analysis, writing each result to ``<destination>/<section>``.

    Returns a summary table, also written to ``findings``, with the row count and key metrics of each
    ``section`` as ``finding`` and ``value``.
    """
    spark = transactions.sparkSession
    enriched = write_table(
        enrich_transactions(transactions, reports), f"{destination}/enriched"
    )

    def write_sections(source_df: DataFrame, sections: list[_Section]) -> list[Finding]:
        def write_section(section: _Section) -> list[Finding]:
            result_df = write_table(
                section.compute(source_df), f"{destination}/{section.name}"
            )
            return _collect_findings(section.name, result_df, section.findings)

        return [
            finding
            for findings in map_concurrently(spark, write_section, sections, 4)
            for finding in findings
        ]

    def compare_models() -> list[Finding]:
        scores = score_challenger_and_baseline(
            build_experiment_dataset(enriched), destination
        )
        return write_sections(scores, _build_model_sections(test_capacity))

    job_results = run_parallel_jobs(
        spark,
        compare_models,
        lambda: write_sections(enriched, _build_profile_sections(baseline_capacity)),
        lambda: write_sections(
            baselines.hash_review_ledger(enriched, baseline_capacity),
            _build_baseline_sections(),
        ),
        lambda: _collect_findings(
            "enriched", enriched, {"fraud_rate": avg("is_fraud_flag")}
        ),
    )
    summary_rows = sorted(
        finding for job_findings in job_results for finding in job_findings
    )
    findings = create_local_table(
        spark, summary_rows, "section string, finding string, value double"
    )
    return write_table(findings, f"{destination}/findings")


def _collect_findings(
    section_name: str, df: DataFrame, aggregates: Mapping[str, Column]
) -> list[Finding]:
    aggregates = {"row_count": count("*"), **aggregates}
    values = df.agg(
        *(aggregate.cast("double") for aggregate in aggregates.values())
    ).first()
    return [(section_name, name, value) for name, value in zip(aggregates, values)]


def _build_profile_sections(capacity: int) -> list[_Section]:
    fraud_count = when(col("is_fraud_flag") == 1, col("row_count"))
    histogram_metrics = {"most_frauds_in_a_bin": F.max(fraud_count)}
    return [
        _Section("sample", lambda df: sample_events(df, 0.05)),
        _Section(
            "missingness",
            lambda df: profiles.missingness(df, TRANSACTION_COLUMNS),
            {"highest_missing_pct": F.max("missing_pct")},
        ),
        _Section(
            "category_profile",
            profiles.category_profile,
            {"largest_category": F.max("per_cat_count")},
        ),
        _Section(
            "category_cardinality",
            profiles.category_cardinality,
            {"most_categories": F.max("category_count")},
        ),
        _Section("category_size_histogram", profiles.category_size_histogram),
        _Section("top_categories", profiles.top_categories),
        _Section(
            "category_class_bands",
            profiles.category_class_bands,
            {"categories_with_fraud": count_if(col("target_count") > 0)},
        ),
        _Section(
            "periodic_histogram", histograms.periodic_histogram, histogram_metrics
        ),
        _Section(
            "continuous_histogram", histograms.continuous_histogram, histogram_metrics
        ),
        _Section(
            "report_lag", lags.report_lag, {"mean_lag_days": avg("difference_days")}
        ),
        _Section(
            "report_lag_audit",
            lags.report_lag_audit,
            {"reports_before_transaction": F.sum("invalid_count")},
        ),
        _Section(
            "resampled_review",
            lambda df: baselines.random_review_losses(df, capacity),
            {"mean_loss": F.sum("mean_loss")},
        ),
    ]


def _build_baseline_sections() -> list[_Section]:
    return [
        _Section(
            "hash_review",
            baselines.hash_review_months,
            {"frauds_caught": F.sum("tp_count")},
        ),
        _Section(
            "loss_fractions",
            baselines.loss_fractions,
            {
                "mean_loss_fraction_after_review": F.max(
                    "mean_loss_fraction_after_review"
                )
            },
        ),
        _Section(
            "loss_totals",
            baselines.loss_totals,
            {
                "full_fraud_amount": F.sum("full_fraud_amount"),
                "change_pct": F.sum("change_pct"),
            },
        ),
    ]


def _build_model_sections(capacity: int) -> list[_Section]:
    def sum_by_model(column: str) -> dict[str, Column]:
        return {
            f"{model}_{column}": F.sum(when(col("model_name") == model, col(column)))
            for model in ("challenger", "baseline")
        }

    return [
        _Section("lift_curves", curves.lift_curves),
        _Section(
            "model_losses",
            lambda scores: monthly_test_losses(scores, capacity),
            sum_by_model("loss"),
        ),
        _Section(
            "loss_reduction",
            lambda scores: review.mean_loss_reduction(
                review.build_monthly_ledger(scores, capacity)
            ),
            sum_by_model("mean_loss_reduction"),
        ),
    ]
