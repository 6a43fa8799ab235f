"""End-to-end pipeline tests from CSV exports: full runs, resumed runs and individual CLI stages."""

import json
from dataclasses import replace

import pytest

from fraudsieve import cli
from fraudsieve.plans import end_to_end, stages
from fraudsieve.schema import TRANSACTION_EXPORT
from fraudsieve.sources.artifacts import load_model
from tests.support import read_json_lines, to_pandas, prevented_fraud, read_source_rows


@pytest.fixture(scope="module")
def run_settings(data_dir, tmp_path_factory):
    export_dirs = [
        tmp_path_factory.mktemp(name) for name in ("transactions", "reports")
    ]
    for export_dir, name in zip(
        export_dirs, ("transaction_csv_lines", "report_csv_lines")
    ):
        for file_name, lines in (
            read_source_rows(data_dir, name)
            .sort_values("line_no")
            .groupby("file_name")
            .line_text
        ):
            (export_dir / file_name).write_bytes(
                "".join(f"{line}\n" for line in lines).encode()
            )
    return end_to_end.RunSettings(*map(str, export_dirs), run_id="first", capacity=20)


@pytest.fixture(scope="module")
def finished_run(spark, run_settings, tmp_path_factory):
    destination = tmp_path_factory.mktemp("runs")
    return (
        destination / "run-first",
        end_to_end.run_end_to_end(spark, run_settings, str(destination)).first(),
    )


def forbid(*_, **__):
    raise OSError("this stage must not run")


def test_summary_matches_stored_outputs(spark, finished_run):
    run_dir, summary = finished_run
    validate, predictions, labels, train_dataset = (
        to_pandas(spark.read.parquet(f"{run_dir}/{name}"))
        for name in ("validate_transactions", "predictions", "labels", "train_dataset")
    )
    scored = validate.merge(predictions).assign(
        is_fraud_flag=lambda df: df.event_id.isin(labels.dropna().event_id)
    )
    assert (
        len(scored) == len(validate) == int(0.3 * (len(validate) + len(train_dataset)))
    )
    prevented_losses = (
        summary.prevented_fraud_loss,
        summary.baseline_prevented_fraud_loss,
    )
    assert prevented_losses == pytest.approx(prevented_fraud(scored, 20))
    assert summary.run_id == "first" and summary.relative_prevented_loss > 2
    assert list(json.loads((run_dir / "dictionary.json").read_text())) == [
        "pos_entry_mode"
    ]


def test_failed_run_stops_and_resumes_from_completed_stages(
    spark, run_settings, finished_run, tmp_path
):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(stages, "train_model", forbid)
        end_to_end.run_end_to_end(spark, run_settings, str(tmp_path))
    assert not (tmp_path / "run-first/predictions").exists()

    (tmp_path / "run-first/model/half-written").mkdir(parents=True)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(end_to_end, "ingest_and_split", forbid)
        patch.setattr(stages, "build_dataset", forbid)
        assert (
            end_to_end.run_end_to_end(spark, run_settings, str(tmp_path)).first()
            == finished_run[1]
        )


def test_run_id_cannot_be_reused_with_different_settings(
    spark, run_settings, finished_run
):
    with pytest.raises(ValueError, match="other settings"):
        end_to_end.run_end_to_end(
            spark, replace(run_settings, config="v0.1"), str(finished_run[0].parent)
        )


@pytest.mark.parametrize(
    "setting",
    [{"config": "v9"}, {"validate_fraction": -1}, {"capacity": -1}, {"rounds": 0}],
)
def test_invalid_settings_are_rejected_before_run_starts(run_settings, setting):
    with pytest.raises(ValueError):
        replace(run_settings, **setting)


def test_run_command_prints_summary(run_settings, finished_run, capsys):
    run_dir, summary = finished_run
    export_args = f"--transaction-exports {run_settings.transaction_exports} --report-exports {run_settings.report_exports}"
    cli.main(
        f"run {export_args} --destination {run_dir.parent} --run-id first --capacity 20".split()
    )
    assert str(summary.relative_prevented_loss) in capsys.readouterr().out


def test_run_command_accepts_custom_csv_dialect_and_hyperparameters(spark, tmp_path):
    header = ";".join(field.header for field in TRANSACTION_EXPORT)
    lines = [f"09.05.2023 14:{n:02d};e{n};a;;;;;05;{n};" for n in range(60)]
    (tmp_path / "transactions.csv").write_text("\n".join([header, *lines]))
    reports = [f"e{n};01.06.2023 00:00" for n in range(9)]
    (tmp_path / "reports.csv").write_text("\n".join(["eventId;reportedTime", *reports]))
    command = "run --transaction-exports @transactions.csv --report-exports @reports.csv --destination @ --run-id r"
    options = [
        "--rounds",
        "3",
        "--depth",
        "1",
        "--delimiter",
        ";",
        "--time-forms",
        "dd.MM.yyyy HH:mm",
    ]
    cli.main([*command.replace("@", f"{tmp_path}/").split(), *options])
    tree_model = load_model(f"{tmp_path}/run-r/model").stages[-1]
    assert (tree_model.getNumTrees, tree_model.getMaxDepth()) == (3, 1)
    assert read_json_lines(tmp_path / "run-r/summary")[0]["average_txn_count"] == 18


def test_stage_commands_match_end_to_end_run(run_settings, finished_run, tmp_path):
    export_args = f"--transaction-exports {run_settings.transaction_exports} --report-exports {run_settings.report_exports}"
    commands = f"""
        ingest {export_args} --train @train --validate @validate --labels @labels --quarantine @rejected --salt first
        fit-dictionary --source @train --destination @modes.json
        build-dataset --transactions @train --labels @labels --dictionary @modes.json --destination @train_set
        build-dataset --transactions @validate --dictionary @modes.json --destination @unlabelled_set
        train --dataset @train_set --destination @model
        score --dataset @unlabelled_set --model @model --destination @scores
        evaluate --predictions @scores --labels @labels --transactions @validate --capacity 20 --destination @summary
    """
    for command in commands.strip().splitlines():
        cli.main(command.replace("@", f"{tmp_path}/").split())
    assert (
        read_json_lines(tmp_path / "summary")[0]["prevented_fraud_loss"]
        == finished_run[1].prevented_fraud_loss
    )


def test_query_command_writes_predefined_query_result(spark, tiny_dir, tmp_path):
    cli.main(
        f"query profiling.missingness_profile --data-dir {tiny_dir} --destination {tmp_path}/out".split()
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10
    with pytest.raises(SystemExit):
        cli.main(f"query profiling.nothing --data-dir {tiny_dir}".split())
