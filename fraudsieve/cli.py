"""Command-line interface with one subcommand per job."""

import argparse
import logging
import secrets
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from fraudsieve import defaults
from fraudsieve.operators.labels import attach_labels
from fraudsieve.operators.models import MAIN_CONFIG, MODEL_CONFIGS
from fraudsieve.operators.runs import list_runs
from fraudsieve.plans import (
    end_to_end,
    experiments,
    exploration,
    ingest,
    promotion,
    stages,
    tuning,
)
from fraudsieve.schema import MODEL_FEATURES
from fraudsieve.session import build_session
from fraudsieve.sources.csv_exports import CsvDialect
from fraudsieve.sources.tables import resolve_table, write_table


def _run_pipeline(
    spark: SparkSession, destination: str, run_id: str | None, **settings
) -> DataFrame:
    run_id = run_id or f"{date.today():%Y%m%d}-{secrets.token_hex(3)}"
    return end_to_end.run_end_to_end(
        spark, end_to_end.RunSettings(run_id=run_id, **settings), destination
    )


def _run_exploration(
    spark: SparkSession, transactions: str, labels: str, destination: str
) -> DataFrame:
    return exploration.explore(
        resolve_table(spark, transactions), resolve_table(spark, labels), destination
    )


def _run_comparison(
    spark: SparkSession,
    transactions: str,
    labels: str,
    run_configs: str,
    destination: str,
    **trees,
) -> DataFrame:
    labelled = attach_labels(
        resolve_table(spark, transactions), resolve_table(spark, labels)
    )
    return experiments.compare_configs(
        labelled, list_runs(resolve_table(spark, run_configs)), destination, **trees
    )


def _run_tuning(
    spark: SparkSession, transactions: str, labels: str, **settings
) -> DataFrame:
    return tuning.tune_main_model(
        resolve_table(spark, transactions), resolve_table(spark, labels), **settings
    )


def _run_promotion(
    spark: SparkSession, transactions: str, feed: str, labels: str, **settings
) -> DataFrame:
    return promotion.retrain_and_promote(
        *(resolve_table(spark, path) for path in (transactions, feed, labels)),
        **settings,
    )


def _run_query(
    spark: SparkSession, query: Callable, data_dir: str, destination: str | None
) -> None:
    result = query(spark, data_dir)
    if destination:
        write_table(result, destination)
    else:
        result.show(truncate=False)


def _resolve_query(name: str) -> Callable:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            import_module(f"fraudsieve.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's options are passed to its job as keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="fraudsieve", description="Choose card transactions for fraud review."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, summary: str, path_args: str, show: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job, show=show)
        for path_arg in path_args.split():
            subparser.add_argument(f"--{path_arg}", required=True, metavar="PATH")
        return subparser

    run_cmd = add_command(
        "run",
        _run_pipeline,
        "go from CSV exports to an evaluated model",
        "transaction-exports report-exports destination",
        show=True,
    )
    run_cmd.add_argument(
        "--run-id",
        help="salts the split; repeat an id to restart that run (default: a new id)",
    )

    ingest_cmd = add_command(
        "ingest",
        ingest.ingest_and_split,
        "type the CSV exports and split the transactions",
        "transaction-exports report-exports train labels quarantine",
    )
    ingest_cmd.add_argument(
        "--validate", metavar="PATH", help="not needed with --validate-fraction=-1"
    )
    ingest_cmd.add_argument("--salt", default=defaults.SPLIT_SALT)
    ingest_cmd.add_argument(
        "--keep-extras",
        action="store_true",
        help="also store the exports' other columns, as text",
    )

    dictionary_cmd = add_command(
        "fit-dictionary",
        stages.fit_dictionary,
        "fit category encodings",
        "source destination",
    )
    dictionary_cmd.add_argument("--features", nargs="+", default=["pos_entry_mode"])

    dataset_cmd = add_command(
        "build-dataset",
        stages.build_dataset,
        "build a numeric dataset",
        "transactions destination",
    )
    dataset_cmd.add_argument(
        "--labels", metavar="PATH", help="without labels every flag is -1"
    )
    dataset_cmd.add_argument("--dictionary", metavar="PATH")
    dataset_cmd.add_argument("--features", nargs="+", default=MODEL_FEATURES)

    train_cmd = add_command(
        "train", stages.train_model, "train and save a model", "dataset destination"
    )

    add_command(
        "score",
        stages.score_dataset,
        "score a dataset with a saved model",
        "dataset model destination",
    )
    evaluate_cmd = add_command(
        "evaluate",
        stages.evaluate,
        "measure the fraud value that reviewing by score prevents",
        "predictions labels transactions destination",
        show=True,
    )
    add_command(
        "explore",
        _run_exploration,
        "run the exploratory study",
        "transactions labels destination",
        show=True,
    )
    compare_cmd = add_command(
        "compare",
        _run_comparison,
        "train and evaluate every configured run",
        "transactions labels run-configs destination",
        show=True,
    )

    tune_cmd = add_command(
        "tune",
        _run_tuning,
        "cross-validate the main model's settings",
        "transactions labels destination",
        True,
    )
    tune_cmd.add_argument(
        "--rounds",
        type=int,
        nargs="+",
        default=[10, 50],
        help="numbers of trees to try",
    )
    tune_cmd.add_argument(
        "--depths", type=int, nargs="+", default=[4, 6], help="numbers of levels to try"
    )

    promote_cmd = add_command(
        "promote",
        _run_promotion,
        "retrain, and go live if better",
        "transactions feed labels folder",
        True,
    )
    promote_cmd.add_argument(
        "--incumbent",
        metavar="PATH",
        help="a saved scorer (default: the folder's live one)",
    )

    query_cmd = add_command(
        "query", _run_query, "run a ready-made query on a folder of tables", "data-dir"
    )
    query_cmd.add_argument(
        "query", type=_resolve_query, help="such as evaluation.monthly_fraud_loss"
    )
    query_cmd.add_argument(
        "--destination",
        metavar="PATH",
        help="store the result instead of showing its first rows",
    )

    for subparser in (run_cmd, ingest_cmd):
        subparser.add_argument(
            "--validate-fraction", type=float, default=defaults.VALIDATE_FRACTION
        )
        subparser.add_argument("--delimiter", default=CsvDialect.delimiter)
        subparser.add_argument(
            "--time-forms",
            nargs="+",
            default=CsvDialect.time_forms,
            help="Spark datetime patterns",
        )
    for subparser in (run_cmd, train_cmd, compare_cmd):
        subparser.add_argument(
            "--rounds", type=int, help="number of trees (default: the config's)"
        )
        subparser.add_argument(
            "--depth", type=int, help="levels of a tree (default: the config's)"
        )
    for subparser in (run_cmd, train_cmd):
        subparser.add_argument("--config", choices=MODEL_CONFIGS, default=MAIN_CONFIG)
    for subparser in (run_cmd, evaluate_cmd):
        subparser.add_argument(
            "--capacity",
            type=int,
            default=defaults.VALIDATE_CAPACITY,
            help="reviews a month",
        )
        subparser.add_argument(
            "--resamples",
            type=int,
            help="draw the random baseline (default: its exact mean)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print its summary report, if it has one."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    show = options.pop("show")
    master = options.pop("master")
    if "delimiter" in options:
        options["dialect"] = CsvDialect(
            options.pop("delimiter"), tuple(options.pop("time_forms"))
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fraudsieve").setLevel(logging.INFO)
    result = job(build_session(master), **options)
    if show:
        result.show(1000, truncate=False, vertical=len(result.columns) > 9)
