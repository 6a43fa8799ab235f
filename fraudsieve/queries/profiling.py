"""Queries that profile columns, class distributions, report lags and data quality."""

from pyspark.sql import DataFrame, SparkSession

from fraudsieve.operators import (
    audits,
    histograms,
    labels,
    lags,
    policies,
    profiles,
    sketches,
)
from fraudsieve.queries.preparation import labelled_history
from fraudsieve.sources.tables import Tables


def missingness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and percentage for each transaction column."""
    return profiles.missingness(Tables(spark, data_dir).transactions)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct events per category across history and feed. A difference indicates duplicates."""
    tables = Tables(spark, data_dir)
    return profiles.category_profile(
        tables.transactions.unionByName(tables.feed, allowMissingColumns=True)
    )


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count for each categorical column."""
    return profiles.category_cardinality(Tables(spark, data_dir).transactions)


def category_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of category frequencies to show the long tail of each categorical column."""
    return profiles.category_size_histogram(Tables(spark, data_dir).transactions)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each categorical column."""
    return profiles.top_categories(Tables(spark, data_dir).transactions)


def category_class_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of fraud and non-fraud transactions, with credible intervals."""
    return profiles.category_class_bands(labelled_history(spark, data_dir))


def periodic_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fraud and non-fraud histograms for each calendar field, with credible intervals."""
    return histograms.periodic_histogram(labelled_history(spark, data_dir))


def continuous_class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-class histograms of amount and available cash over 99 shared bins, with credible intervals."""
    return histograms.continuous_histogram(labelled_history(spark, data_dir))


def feature_class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the separation between the fraud and non-fraud distributions of each candidate feature."""
    return profiles.class_separation(labelled_history(spark, data_dir))


def entry_mode_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check observed entry modes against the documented codes and report each mode's fraud risk."""
    return audits.audit_entry_modes(
        labelled_history(spark, data_dir), Tables(spark, data_dir).read("entry_modes")
    )


def missing_zip_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transactions with null and ``0`` zip codes by entry mode, merchants and fraud rate."""
    return audits.audit_missing_zip_fraud(labelled_history(spark, data_dir))


def link_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit reports, predictions and the feed for duplicate and unmatched event IDs."""
    tables = Tables(spark, data_dir)
    related_tables = {
        name: tables.read(name)
        for name in ("fraud_reports", "predictions", "transaction_feed")
    }
    return audits.audit_join_integrity(tables.transactions, related_tables)


def report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fraudulent transaction's report lag in months, days, hours and minutes."""
    return lags.report_lag(labelled_history(spark, data_dir))


def report_lag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraudulent transactions whose report predates the transaction."""
    return lags.report_lag_audit(labelled_history(spark, data_dir))


def earliest_frauds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest fraudulent transactions with their report times."""
    return lags.get_earliest_frauds(labelled_history(spark, data_dir))


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage of transactions with a fraud report from a deterministic 10% sample."""
    return labels.label_coverage(labelled_history(spark, data_dir))


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each month's fraud is reported within 0 to 90 days, to show when labels are reliable."""
    return lags.label_maturity(labelled_history(spark, data_dir))


def over_limit_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fraud in transactions that exceed available cash, to assess whether a hard rule is justified."""
    return policies.over_limit_fraud(labelled_history(spark, data_dir))


def merchant_activity_after_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraud and legitimate activity that blocking each merchant after its first fraud report would stop."""
    return policies.merchant_activity_after_report(labelled_history(spark, data_dir))


def approx_category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of active accounts, merchants and codes, per month and overall."""
    return sketches.monthly_cardinality(Tables(spark, data_dir).transactions)


def approx_frequent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, merchants and codes that appear in at least 1% of transactions, with approximate counts."""
    return sketches.frequent_categories(Tables(spark, data_dir).transactions)


def approx_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of amount and available cash for fraud and non-fraud transactions."""
    return sketches.class_quantiles(labelled_history(spark, data_dir))
