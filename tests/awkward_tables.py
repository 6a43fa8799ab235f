"""Small synthetic input tables covering the edge cases that the schemas allow."""

import csv
import io
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from fraudsieve.schema import TRANSACTION_EXPORT
from fraudsieve.sources.tables import SCHEMAS
from tests.support import to_arrow_table, make_prediction

# Strings that look alike, or that sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    None,
    "NULL",
    "",
    " ",
    "0",
    "05",
    "5",
    "05 ",
    "ab1",
    "AB1",
    "é",
    "e\u0301",
    "\uff31",
    "\U0001d410",
]
EDGE_CASE_STRINGS += ['say "hi", twice', "long" * 600]

# The start of a month, the end of a leap day, and a time in the Europe/London DST gap.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 2, 1),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
    datetime(2023, 3, 26, 1, 30),
]


def generate_transactions(count, seed=0, prefix="e"):
    """Generate skewed transactions: month, merchant and amount each have a hot value in about a third of rows."""
    rng = random.Random(seed)

    def sample_skewed(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def generate_timestamp(index):
        month = sample_skewed(
            datetime(2023, 1, 1),
            [datetime(2023, m, 1) for m in (2, 6, 12)] + [datetime(2024, 1, 1)],
        )
        return (
            EDGE_CASE_TIMESTAMPS[index]
            if index < 3
            else month + timedelta(seconds=rng.uniform(0, 28 * 86_400))
        )

    return [
        {
            "event_id": f"{prefix}{index}{rng.choice(['', 'K', 'é', ' '])}",
            "transaction_time": generate_timestamp(index),
            "account_number": f"a{rng.randrange(40)}",
            "merchant_id": sample_skewed(
                "hot", [None, *(f"m{number}" for number in range(300))]
            ),
            "mcc": rng.choice(EDGE_CASE_STRINGS[:8]),
            "merchant_country": "907",
            "merchant_zip": sample_skewed(None, EDGE_CASE_STRINGS),
            "pos_entry_mode": sample_skewed("05", [None, "NULL", "5", "81", "01"]),
            "transaction_amount": sample_skewed(
                20.0, [0.0, -20.0, 0.1, 0.2, -0.3, rng.randrange(100_000) / 100]
            ),
            "available_cash": rng.choice([None, 0.0, -0.0, 10.0, 500.0]),
        }
        for index in range(count)
    ]


def to_csv_lines(transactions, fields=TRANSACTION_EXPORT):
    """Serialize transactions to CSV lines, starting with the header."""

    def format_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue()

    def format_value(value):
        return f"{value:%Y-%m-%dT%H:%M:%SZ}" if isinstance(value, datetime) else value

    rows = [
        [format_value(row[field.column]) for field in fields] for row in transactions
    ]
    return [
        format_line(values) for values in [[field.header for field in fields], *rows]
    ]


def write_tables(output_dir, **tables):
    """Write the given rows as Parquet input tables. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), table_schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_tables(output_dir):
    rng = random.Random(1)
    history = generate_transactions(1_500)
    new_transactions = generate_transactions(150, seed=1, prefix="n")
    feed = _generate_feed(rng, history, new_transactions)
    return write_tables(
        output_dir,
        transactions=history,
        fraud_reports=_with_skewed_duplicates(
            _generate_reports(rng, history + new_transactions)
        ),
        predictions=_with_skewed_duplicates(_generate_predictions(rng, history)),
        transaction_feed=_with_skewed_duplicates(feed),
        transaction_csv_lines=_generate_csv_lines(history),
        run_configs=[
            {
                "run_id": "r|1",
                "model_config": "v0.0",
                "validate_fraction": 0.29,
                "monthly_capacity": 7,
            },
            {
                "run_id": "../é",
                "model_config": "v0.3",
                "validate_fraction": 0.9,
                "monthly_capacity": 200,
            },
            {
                "run_id": "none",
                "model_config": "v0.0",
                "validate_fraction": 0.0001,
                "monthly_capacity": 1,
            },
        ],
        entry_modes=[
            {"pos_entry_mode": code, "mode_name": f"mode {code}"}
            for code in ("05", "81", "99")
        ],
    )


def _with_skewed_duplicates(rows):
    """Duplicate every seventh row and repeat one hot row so it makes up about a third of the result."""
    return rows + rows[::7] + [rows[5]] * (len(rows) // 2)


def _generate_reports(rng, transactions):
    frauds = transactions[:3] + rng.sample(transactions, 200)
    reports = [
        {
            "event_id": row["event_id"],
            "reported_time": row["transaction_time"] + timedelta(hours=hours),
        }
        for row in frauds
        for hours in rng.sample(
            [-50, -3, 0, 1, 24 * 7, 24 * 45, 24 * 400], rng.choice([1, 1, 3])
        )
    ]
    undated_reports = [
        {"event_id": row["event_id"], "reported_time": None}
        for row in transactions[::50]
    ]
    return [
        *reports,
        *undated_reports,
        {"event_id": "nobody", "reported_time": datetime(2023, 5, 1)},
    ]


def _generate_predictions(rng, history):
    scorers = {
        "fine": rng.random,
        "Coarse": lambda: rng.choice([0.0, 0.5, 1.0]),
        "flat": lambda: 0.5,
    }
    predictions = [
        make_prediction(row["event_id"], scorer(), model_name)
        for model_name, scorer in scorers.items()
        for row in history
        if rng.random() < 0.9
    ]
    return [*predictions, make_prediction("nobody", 1.0, "fine")]


def _generate_feed(rng, history, new_transactions):
    redelivered = rng.sample(history, 30)
    corrected = [
        {**row, column: value}
        for row in rng.sample(history, 30) + rng.sample(new_transactions, 30)
        for column, value in [
            ("merchant_zip", None),
            ("pos_entry_mode", "77"),
            ("transaction_time", EDGE_CASE_TIMESTAMPS[2]),
        ]
    ]
    versions = new_transactions + redelivered + corrected
    delays = [
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=40),
    ]
    return [
        {
            **row,
            "message_id": message_id,
            "received_time": row["transaction_time"] + rng.choice(delays),
        }
        for row, message_id in zip(
            versions, rng.sample(range(-100, 10_000), len(versions))
        )
    ]


def _generate_csv_lines(history):
    # Synthetic lines that are deliberately malformed.
    malformed_lines = [
        "",
        "too,few",
        '2023-05-09 14:03:27,x1,a,m,1,1,"open,05,1.00,',
        "2023-05-09 14:03:27,,a,m,1,1,z,05,NaN,",
        "2023-02-29 14:03:27,x2,a,m,1,1,z,05,NaN,",
        "2023-05-09T14:03:27,x3,a,m,1,1,z,05,1.00,",
        "2023-05-09 14:03:27,x4,a,m,1,1,z,05,1.,",
        "2023-05-09 14:03:27,x5,a,m,1,1,z,05,1.00,1e3",
    ]
    valid_lines = to_csv_lines(history[:100])
    exports = {
        "plain.csv": [
            f"{line}\r" for line in valid_lines + malformed_lines + valid_lines[:2]
        ],
        "reversed.csv": to_csv_lines(history[100:200], TRANSACTION_EXPORT[::-1])
        + malformed_lines,
    }
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line}
        for file_name, lines in exports.items()
        for line_no, line in enumerate(lines, start=1)
    ]
