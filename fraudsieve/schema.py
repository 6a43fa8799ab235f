"""Schemas for stored tables and raw exports, plus column groups and feature lists."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = _build_schema(
    event_id=StringType(),
    transaction_time=TimestampNTZType(),
    account_number=StringType(),
    merchant_id=StringType(),
    mcc=StringType(),
    merchant_country=StringType(),
    merchant_zip=StringType(),
    pos_entry_mode=StringType(),
    transaction_amount=DoubleType(),
    available_cash=DoubleType(),
)
TRANSACTION_FEED = StructType(
    [
        *TRANSACTIONS,
        *_build_schema(message_id=LongType(), received_time=TimestampNTZType()),
    ]
)
FRAUD_REPORTS = _build_schema(event_id=StringType(), reported_time=TimestampNTZType())
PREDICTIONS = _build_schema(
    event_id=StringType(), model_name=StringType(), score=DoubleType()
)
CSV_LINES = _build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)
RUN_CONFIGS = _build_schema(
    run_id=StringType(),
    model_config=StringType(),
    validate_fraction=DoubleType(),
    monthly_capacity=IntegerType(),
)
ENTRY_MODES = _build_schema(pos_entry_mode=StringType(), mode_name=StringType())

TRANSACTION_COLUMNS = tuple(TRANSACTIONS.fieldNames())
CATEGORICAL_COLUMNS = (
    "account_number",
    "merchant_id",
    "mcc",
    "merchant_country",
    "merchant_zip",
    "pos_entry_mode",
)
MONEY_COLUMNS = ("transaction_amount", "available_cash")

# Input columns required by the production model, and the features derived from them.
MODEL_INPUTS = (
    "transaction_time",
    "transaction_amount",
    "available_cash",
    "pos_entry_mode",
)
MODEL_FEATURES = (
    "txn_month",
    "txn_day_of_month",
    "txn_day_of_week",
    "txn_hour",
    "transaction_amount",
    "available_cash",
    "pos_entry_mode",
)
# Features used by the models in the exploratory analysis.
EXTENDED_FEATURES = (
    "txn_month",
    "txn_day_of_week",
    "txn_hour",
    "txn_minute",
    "txn_second",
    "transaction_amount",
    "available_cash",
    "mcc",
    "pos_entry_mode",
)


@dataclass(frozen=True)
class ExportField:
    """Mapping from an export header to its target column and parsing rules."""

    header: str
    column: str
    kind: str = "text"
    required: bool = False


# Header names match the card processor's exports.
TRANSACTION_EXPORT = (
    ExportField("transactionTime", "transaction_time", "time", required=True),
    ExportField("eventId", "event_id", required=True),
    ExportField("accountNumber", "account_number", required=True),
    ExportField("merchantId", "merchant_id"),
    ExportField("mcc", "mcc"),
    ExportField("merchantCountry", "merchant_country"),
    ExportField("merchantZip", "merchant_zip"),
    ExportField("posEntryMode", "pos_entry_mode"),
    ExportField("transactionAmount", "transaction_amount", "decimal", required=True),
    ExportField("availableCash", "available_cash", "decimal"),
)
REPORT_EXPORT = (
    ExportField("reportedTime", "reported_time", "time"),
    ExportField("eventId", "event_id", required=True),
)
HEADER_TO_COLUMN = {
    field.header: field.column for field in (*TRANSACTION_EXPORT, *REPORT_EXPORT)
}
