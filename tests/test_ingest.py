"""Tests for CSV export ingestion. The malformed lines are synthetic test data."""

import gzip
import re
from collections import Counter

import pytest

from fraudsieve.plans import ingest
from fraudsieve.schema import REPORT_EXPORT, TRANSACTION_EXPORT, TRANSACTIONS
from fraudsieve.sources.csv_exports import CsvDialect, read_export
from fraudsieve.sources.dictionaries import load_dictionary
from tests.awkward_tables import to_csv_lines, generate_transactions
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    to_arrow_table,
    assert_same_rows,
    at,
    collect_as_dict,
    executed_plans,
    event_ids_in_hash_order,
    settings,
    transaction,
)

HEADER = to_csv_lines([])[0]


def write_export(path, lines, line_terminator="\r\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_terminator for line in lines).encode())
    return str(path)


def to_exported_row(row):
    """Return a transaction as it reads back from CSV: time truncated to seconds and empty strings as nulls."""
    values = {column: None if value == "" else value for column, value in row.items()}
    return {
        **values,
        "transaction_time": row["transaction_time"].replace(microsecond=0),
    }


def run_ingest(spark, base_dir, **options):
    names = (
        "transaction_exports",
        "report_exports",
        "train",
        "validate",
        "labels",
        "quarantine",
    )
    return ingest.ingest_and_split(
        spark, **{name: f"{base_dir}/{name}" for name in names}, **options
    )


def ingest_without_split(spark, source, output_dir, **options):
    outputs = {"train": f"{output_dir}/train", "quarantine": f"{output_dir}/quarantine"}
    return ingest.ingest_transactions(
        spark, source, **outputs, validate_fraction=-1, **options
    )["train"]


@pytest.fixture
def exported(tmp_path):
    rows = generate_transactions(200)
    write_export(tmp_path / "transaction_exports/a.csv", to_csv_lines(rows[:120]))
    write_export(
        tmp_path / "transaction_exports/2024/b.csv",
        to_csv_lines(rows[100:], TRANSACTION_EXPORT[::-1]),
        "\n",
    )
    write_export(
        tmp_path / "report_exports/r.csv",
        ["eventId,reportedTime", "e1,2023-03-26T01:30:00Z"],
    )
    return [to_exported_row(row) for row in rows]


def test_exports_with_different_column_orders_are_parsed_and_split(
    spark, tmp_path, exported
):
    run_ingest(spark, tmp_path, salt="pepper", validate_fraction=0.25)
    held_out_ids = event_ids_in_hash_order(exported, "pepper")[:50]
    for split, is_held_out in [("train", False), ("validate", True)]:
        expected = [
            row for row in exported if (row["event_id"] in held_out_ids) == is_held_out
        ]
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{split}").toArrow(),
            to_arrow_table(expected, TRANSACTIONS),
        )
    labels = spark.read.parquet(f"{tmp_path}/labels")
    assert collect_as_dict(labels, "event_id", "reported_time") == {
        "e1": at("2023-03-26 01:30")
    }


def test_train_only_ingest_skips_validation_table_and_rerun_overwrites_outputs(
    spark, tmp_path, exported
):
    assert run_ingest(spark, tmp_path, validate_fraction=-1)["train"].count() == 200
    assert not (tmp_path / "validate").exists()
    run_ingest(spark, tmp_path)
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("train", "validate", "labels")
    ]
    assert row_counts == [140, 60, 1]


def test_train_only_rerun_archives_previous_validation_table(spark, tmp_path, exported):
    run_ingest(spark, tmp_path)
    assert run_ingest(spark, tmp_path, validate_fraction=-1)["train"].count() == 200
    assert not (tmp_path / "validate").exists()
    assert len(list(tmp_path.glob("_validate.replaced-*"))) == 1


def test_invalid_fraction_is_rejected_before_any_write(spark, tmp_path, exported):
    with pytest.raises(ValueError, match="fraction"):
        run_ingest(spark, tmp_path, validate_fraction=0)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "report_exports",
        "transaction_exports",
    ]


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    reason_by_line = {
        "2023-05-09 14:03:27,twice,a,,,,,05,5,": None,
        '2023-05-09T14:03:27Z,"twice",a,"",,,,05,5.00,': None,
        "2023-05-09 14:03:27,twice,a,,,,,05,NaN,": "bad_number",
        "2023-05-09 14:03:27,torn,a,,,,,05,5,": "conflicting_versions",
        "2023-05-09 14:03:27,torn,a,,,,,05,5,0": "conflicting_versions",
        "": "field_count",
        "2023-05-09 14:03:27,wide,a,,,,,05,5,,": "field_count",
        '2023-05-09 14:03:27,open,a,,,,"AB1,05,5,': "field_count",
        "never,,a,,,,,05,NaN,": "missing_value",
        HEADER: "bad_time",
        "2023-05-09 14:03:27,cash,a,,,,,05,5,n/a": "bad_number",
    }
    source = write_export(tmp_path / "export.csv", [HEADER, *reason_by_line])
    accepted_df = ingest_without_split(spark, source, tmp_path)
    assert [row.event_id for row in accepted_df.collect()] == ["twice"]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "line_no", "line_text", "reason"
    )
    expected = [
        (n, f"{line}\r", reason)
        for n, (line, reason) in enumerate(reason_by_line.items(), start=2)
        if reason
    ]
    assert sorted(map(tuple, quarantined_df.collect())) == expected


@pytest.mark.parametrize(
    ("amounts", "passes"),
    [((5, 6), [3, 2, 3]), ((5, 5), [2, 3, 3])],
    ids=["conflict", "copy"],
)
def test_scan_counts_for_source_files_parsed_lines_and_events(
    spark, tmp_path, amounts, passes
):
    duplicates = [f"2023-05-09 14:03:27,again,a,,,,,05,{amount}," for amount in amounts]
    source = write_export(
        tmp_path / "export.csv",
        [*to_csv_lines(generate_transactions(50)), "too,few", *duplicates],
    )
    outputs = {
        name: f"{tmp_path}/{name}" for name in ("train", "validate", "quarantine")
    }
    with executed_plans(spark) as plans:
        ingest.ingest_transactions(spark, source, **outputs)
    scan_counts = Counter(re.findall(r"FileScan .*paths\)\[(.*?)\]", "\n".join(plans)))
    assert list(scan_counts.values())[:3] == passes


@pytest.mark.parametrize(
    "cluster", [{}, CLUSTER_LIKE_CONFIG], ids=["broadcast", "shuffle"]
)
def test_every_occurrence_of_invalid_and_conflicting_lines_is_quarantined(
    spark, tmp_path, cluster
):
    def make_line(event_id, amount):
        return f"2023-05-09 14:03:27,{event_id},a,,,,,05,{amount},"

    invalid = [
        ("", "field_count"),
        (make_line("", 5), "missing_value"),
        (make_line(1, "NaN"), "bad_number"),
    ]
    conflicting = [(make_line(1, amount), "conflicting_versions") for amount in (5, 6)]
    event_ids = [f"e{n}" for n in range(9)]
    line_reasons = [
        *invalid,
        *conflicting,
        *((make_line(event_id, 5), None) for event_id in event_ids),
    ] * 20
    source = write_export(
        tmp_path / "export.csv", [HEADER, *(text for text, _ in line_reasons)], "\n"
    )
    outputs = {
        name: f"{tmp_path}/{name}" for name in ("train", "validate", "quarantine")
    }
    with settings(spark, {**cluster, "spark.sql.files.maxPartitionBytes": "2048"}):
        split_dfs = ingest.ingest_transactions(spark, source, **outputs)
    ordered_ids = event_ids_in_hash_order(map(transaction, event_ids), "42fish")
    ids_by_split = {
        split: sorted(row.event_id for row in df.collect())
        for split, df in split_dfs.items()
    }
    assert ids_by_split == {
        "validate": sorted(ordered_ids[:2]),
        "train": sorted(ordered_ids[2:]),
    }
    quarantined_df = spark.read.parquet(outputs["quarantine"]).select(
        "line_no", "line_text", "reason"
    )
    expected = [
        (n, text, reason)
        for n, (text, reason) in enumerate(line_reasons, start=2)
        if reason
    ]
    assert sorted(map(tuple, quarantined_df.collect())) == expected


@pytest.mark.parametrize("amounts", [(), (5, 6)], ids=["header only", "conflict only"])
def test_export_without_accepted_events_produces_empty_splits(spark, tmp_path, amounts):
    lines = [f"2023-05-09 14:03:27,torn,a,,,,,05,{amount}," for amount in amounts]
    outputs = {
        name: f"{tmp_path}/{name}" for name in ("train", "validate", "quarantine")
    }
    ingest.ingest_transactions(
        spark, write_export(tmp_path / "export.csv", [HEADER, *lines]), **outputs
    )
    assert [spark.read.parquet(path).count() for path in outputs.values()] == [
        0,
        0,
        len(lines),
    ]


def test_report_ingest_keeps_duplicates_and_null_timestamps_but_quarantines_invalid_lines(
    spark, tmp_path
):
    lines = [
        "reportedTime,eventId,note",
        "2023-05-09 00:00:00,a,",
        "2023-05-09 00:00:00,a,",
        ",b,",
        "soon,c,",
        ",,",
    ]
    source = write_export(tmp_path / "reports.csv", lines)
    labels = ingest.ingest_reports(
        spark, source, f"{tmp_path}/labels", f"{tmp_path}/quarantine"
    )
    assert sorted(map(tuple, labels.collect())) == [
        ("a", at("2023-05-09")),
        ("a", at("2023-05-09")),
        ("b", None),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_as_dict(quarantined_df, "line_no", "reason") == {
        5: "bad_time",
        6: "missing_value",
    }


@pytest.mark.parametrize(
    "lines",
    [["eventId,time", "a,"], ["eventId,time"]],
    ids=["with data", "header only"],
)
def test_header_with_missing_column_raises(spark, tmp_path, lines):
    source = write_export(tmp_path / "reports.csv", lines)
    with pytest.raises(Exception, match="reports.csv lacks reportedTime"):
        read_export(spark, source, REPORT_EXPORT)


@pytest.mark.parametrize(
    "first_line", ["", "a,2023-05-09 00:00:00"], ids=["blank", "data"]
)
def test_header_must_be_on_first_line(spark, tmp_path, first_line):
    source = write_export(
        tmp_path / "reports.csv", [first_line, "eventId,reportedTime", "b,"]
    )
    with pytest.raises(Exception, match="reports.csv lacks reportedTime, eventId"):
        read_export(spark, source, REPORT_EXPORT)


def test_later_lines_containing_column_names_are_parsed_as_data(spark, tmp_path):
    lines = ["reportedTime,eventId", "eventId,reportedTime", ",eventId", ",b"]
    export = read_export(
        spark, write_export(tmp_path / "reports.csv", lines), REPORT_EXPORT
    )
    assert collect_as_dict(export.valid(), "event_id", "reported_time") == {
        "eventId": None,
        "b": None,
    }
    assert collect_as_dict(export.rejected(), "line_no", "reason") == {2: "bad_time"}


def test_line_numbers_are_preserved_across_file_partitions(spark, tmp_path):
    lines = to_csv_lines(generate_transactions(300))
    conflicts = [f"2023-05-09 14:03:27,torn,a,,,,,05,{amount}," for amount in (5, 6, 5)]
    bad_lines = {
        2: "too,few",
        90: conflicts[0],
        150: HEADER,
        151: "",
        222: conflicts[1],
        280: conflicts[2],
        308: "last",
    }
    for line_no, line in bad_lines.items():
        lines.insert(line_no - 1, line)
    write_export(tmp_path / "exports/large.csv", lines, "\n")
    write_export(tmp_path / "exports/small.csv", [HEADER, lines[5], "too,few"], "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert (
            ingest_without_split(spark, f"{tmp_path}/exports", tmp_path).count() == 300
        )
    quarantined_rows = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    actual = sorted(
        (row.file_name.rpartition("/")[2], row.line_no, row.line_text)
        for row in quarantined_rows
    )
    assert actual == [
        *(("large.csv", *bad_line) for bad_line in bad_lines.items()),
        ("small.csv", 3, "too,few"),
    ]


def test_valid_lines_are_parsed_without_shuffle_and_stored_without_raw_text(
    spark, tmp_path, exported
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        export = read_export(
            spark, f"{tmp_path}/transaction_exports", TRANSACTION_EXPORT
        )
    header_plan, parse_plan = plans
    assert re.search(r"Exchange.*\n.*partial_min_by", header_plan)
    assert "FileScan text" in parse_plan and not re.search(
        r"\bExchange|Sort", parse_plan
    )
    assert export.valid().filter("line_text IS NOT NULL").isEmpty()


def test_reads_custom_delimiter_and_timestamp_formats(spark, tmp_path):
    valid_lines = ['"a|b"|2023-03-26T01:30:00.123Z', "c,d|26/03/2023"]
    lines = [
        "eventId|reportedTime",
        *valid_lines,
        "e|31/02/2023",
        "f|2023-03-26 01:30:00",
    ]
    dialect = CsvDialect("|", ("yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "dd/MM/yyyy"))
    export = read_export(
        spark, write_export(tmp_path / "reports.csv", lines), REPORT_EXPORT, dialect
    )
    reported_times = collect_as_dict(export.valid(), "event_id", "reported_time")
    assert reported_times == {
        "a|b": at("2023-03-26 01:30:00.123"),
        "c,d": at("2023-03-26"),
    }
    assert collect_as_dict(export.rejected(), "line_no", "reason") == {
        4: "bad_time",
        5: "bad_time",
    }
    with pytest.raises(ValueError, match="delimiter"):
        CsvDialect('"')


def test_extra_columns_are_stored_and_encoded(spark, tmp_path):
    def make_line(event_id, extra_fields=""):
        return f"2023-05-09 14:03:27,{event_id},a,,,,,05,5,{extra_fields}"

    held_out, a, b, c = event_ids_in_hash_order(
        [transaction(event_id) for event_id in "wxyz"], "42fish"
    )
    write_export(
        tmp_path / "exports/1.csv",
        [
            f"{HEADER},a.`b`,,a.`b`",
            make_line(a, ",pos,1,x"),
            make_line(b, ',"web",2,x'),
        ],
    )
    write_export(
        tmp_path / "exports/2.csv",
        [f"{HEADER},Split,a.`b`", make_line(b, ",s,pos"), make_line(held_out, ",,atm")],
    )
    write_export(tmp_path / "exports/3.csv", [HEADER, make_line(a), make_line(c)])
    outputs = {
        name: f"{tmp_path}/{name}"
        for name in ("train", "validate", "quarantine", "dictionary")
    }

    assert set(
        map(
            tuple,
            ingest.encode_extra_columns(
                spark, f"{tmp_path}/exports", **outputs
            ).collect(),
        )
    ) == {
        (a, "a.`b`", "train", "pos", 2 / 3),
        (b, "a.`b`", "train", "pos", 2 / 3),
        (c, "a.`b`", "train", None, 1.0),
        (held_out, "a.`b`", "validate", "atm", None),
        (a, "Split", "train", None, 2 / 3),
        (b, "Split", "train", "s", 1.0),
        (c, "Split", "train", None, 2 / 3),
        (held_out, "Split", "validate", None, 2 / 3),
    }
    assert spark.read.parquet(outputs["validate"]).columns == [
        *TRANSACTIONS.fieldNames(),
        "Split_",
        "a.`b`",
    ]
    assert load_dictionary(spark, outputs["dictionary"]).count() == 4
    assert ingest.encode_extra_columns(
        spark, f"{tmp_path}/exports/3.csv", **outputs
    ).isEmpty()


def test_extra_columns_are_encoded_with_one_scan_per_split(spark, tmp_path):
    header, *lines = to_csv_lines(generate_transactions(50))
    source = write_export(
        tmp_path / "export.csv",
        [f"{header},channel", *(f"{line},web" for line in lines)],
    )
    outputs = {
        name: f"{tmp_path}/{name}"
        for name in ("train", "validate", "quarantine", "dictionary")
    }
    encoded_df = ingest.encode_extra_columns(spark, source, **outputs)
    with executed_plans(spark) as plans:
        assert [row.encoded for row in encoded_df.collect()] == [1.0] * 50
    assert sorted(re.findall(r"FileScan .*/(train|validate)\]", "".join(plans))) == [
        "train",
        "validate",
    ]


def test_reads_gzip_with_bom_and_no_trailing_newline(spark, tmp_path):
    (tmp_path / "reports.csv.gz").write_bytes(
        gzip.compress('\ufeff"eventId",reportedTime\na,'.encode())
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    assert collect_as_dict(
        read_export(spark, str(tmp_path), REPORT_EXPORT).valid(), "event_id", "reason"
    ) == {"a": None}
