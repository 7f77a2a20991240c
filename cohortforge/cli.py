"""The command line: run the study or a single report, convert exports, merge a delivery, or follow a stream."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from cohortforge.clinical import LAST_TRAIN_YEAR
from cohortforge.errors import UsageError
from cohortforge.models.selection import MODEL_FAMILIES
from cohortforge.plans import inputs, releases, study
from cohortforge.plans.jobs import all_jobs
from cohortforge.plans.modelling import Recipe
from cohortforge.plans.patients import merge_delivery
from cohortforge.session import build_spark_session
from cohortforge.sources.catalog import DEFAULT_CATALOG, load_catalog
from cohortforge.sources.exports import (
    to_registry_entries,
    store_parsed_records,
    read_delivered,
    filter_valid_records,
)
from cohortforge.sources.store import Store
from cohortforge.sources.tables import read_files, read_map, read_stream
from cohortforge.streaming.intake import count_exclusions, take_in_exports
from cohortforge.streaming.serving import monitor_models, serve_requests

# Maps each streaming source table to the function that starts its query and a loader for its static inputs.
_STREAM_JOBS = {
    "export_files": (
        take_in_exports,
        lambda spark, data_dir, _: (
            read_map(spark, data_dir, "column_map"),
            inputs.read_vocabulary(spark, data_dir),
        ),
    ),
    "registry_raw": (
        count_exclusions,
        lambda spark, data_dir, _: (inputs.read_vocabulary(spark, data_dir),),
    ),
    "form_requests": (serve_requests, releases.form_and_model),
    "predictions": (
        monitor_models,
        lambda spark, data_dir, _: (inputs.models(spark, data_dir),),
    ),
}


def _build_recipe(options: argparse.Namespace) -> Recipe:
    return Recipe(options.family, options.trials, options.repeats)


def _run_study(options: argparse.Namespace, store: Store) -> None:
    jobs = options.jobs or study.DEFAULT_JOBS
    actions = study.run_study(
        store,
        options.data,
        jobs,
        options.resume,
        _build_recipe(options),
        options.last_train_year,
    )
    for stage, action in actions.items():
        print(f"{stage}: {action}")


def _run_report(options: argparse.Namespace, store: Store) -> None:
    job = all_jobs()[options.name]
    available_kwargs = {"store": store, "recipe": _build_recipe(options)}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result = job(store.spark, options.data, **job_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows)


def _run_convert(options: argparse.Namespace, store: Store) -> None:
    column_map = read_map(store.spark, options.data, "column_map")
    records = store_parsed_records(
        read_delivered(store.spark, options.exports), column_map, store
    )
    to_registry_entries(filter_valid_records(records)).write.parquet(options.entries)


def _run_merge(options: argparse.Namespace, store: Store) -> None:
    entries = read_files(store.spark, options.entries, "registry_raw")
    merge_delivery(
        store, options.name, entries, inputs.read_vocabulary(store.spark, options.data)
    )


def _run_stream(options: argparse.Namespace, store: Store) -> None:
    start_query, load_inputs = _STREAM_JOBS[options.table]
    stream = read_stream(store.spark, options.inbox, options.table)
    start_query(
        stream, *load_inputs(store.spark, options.data, store), store, options.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortforge", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the reports and jobs")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=name != "report", help="folder for the stored datasets"
        )
        subparser.add_argument(
            "--catalog", help="TOML file that changes locations or formats of datasets"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.set_defaults(action=handler)
        return subparser

    study_parser = add_command(
        "study", _run_study, "run the whole study, or only the named jobs or stages"
    )
    study_parser.add_argument(
        "jobs",
        nargs="*",
        help=f"default: {' '.join(study.DEFAULT_JOBS)}; further: calibration reporting release",
    )
    study_parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the stages that are finished and up to date",
    )
    study_parser.add_argument(
        "--last-train-year",
        type=int,
        default=LAST_TRAIN_YEAR,
        help="later onsets are test cases",
    )

    report_parser = add_command(
        "report", _run_report, "run one report or job and show or save its result"
    )
    report_parser.add_argument(
        "name", choices=all_jobs(), metavar="name", help="see the command list"
    )
    report_parser.add_argument(
        "--save", help="new folder for the whole result as Parquet"
    )
    report_parser.add_argument(
        "--rows", type=int, default=50, help="rows to show if the result is not saved"
    )

    for subparser in (study_parser, report_parser):
        subparser.add_argument(
            "--family",
            choices=MODEL_FAMILIES,
            default=Recipe.family,
            help="kind of model to develop",
        )
        subparser.add_argument(
            "--trials",
            type=int,
            default=Recipe.n_trials,
            help="settings to try in the search",
        )
        subparser.add_argument(
            "--repeats",
            type=int,
            default=Recipe.n_repeats,
            help="repeats of the validation",
        )

    convert_parser = add_command(
        "convert",
        _run_convert,
        "turn a folder of CSV exports into raw entries and a quarantine",
    )
    convert_parser.add_argument(
        "exports", help="folder of files named <centre_id>-<file_id>.csv"
    )
    convert_parser.add_argument("entries", help="new folder for the entries as Parquet")

    merge_parser = add_command(
        "merge", _run_merge, "merge a delivery of raw entries into the patient table"
    )
    merge_parser.add_argument("name", help="name of the delivery")
    merge_parser.add_argument("entries", help="its Parquet file or folder")

    stream_parser = add_command(
        "stream", _run_stream, "process the Parquet files that arrive in a folder"
    )
    stream_parser.add_argument(
        "table", choices=_STREAM_JOBS, help="the table that they belong to"
    )
    stream_parser.add_argument("inbox", help="the folder")
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    try:
        catalog = load_catalog(options.catalog) if options.catalog else DEFAULT_CATALOG
        options.action(
            options, Store(build_spark_session(options.master), options.out, catalog)
        )
    except UsageError as error:
        raise SystemExit(str(error)) from error
