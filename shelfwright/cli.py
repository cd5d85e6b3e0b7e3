"""Command-line interface with one subcommand per job, plus `query` for the named queries.

Each subcommand's arguments are generated from its job's signature, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwright.jobs import (
    catalog,
    cycle,
    exports,
    fetch,
    imports,
    loading,
    models,
    online,
    stocktake,
)
from shelfwright.plans.directory import discover_queries
from shelfwright.session import build_session
from shelfwright.streaming import catalog as live_catalog
from shelfwright.streaming import monitors, responses
from shelfwright.streaming import stocktake as live_stocktake
from shelfwright.streaming.runner import TriggerConfig

JOBS = {
    "load-legacy": loading.load_legacy_exports,
    "load-lists": loading.load_manual_lists,
    "load-dump": loading.load_openlibrary_dump,
    "adopt": catalog.adopt_catalog,
    "init": catalog.init_catalog,
    "search": fetch.fetch_work_searches,
    "fetch": fetch.fetch_responses,
    "import": imports.import_catalog,
    "import-online": online.fetch_and_import,
    "import-lists": imports.import_manual_entries,
    "backfill": catalog.backfill_isbns,
    "backfill-olids": catalog.backfill_olids,
    "replay-scans": stocktake.replay_scans,
    "catalog-unknown": stocktake.catalog_unknown_isbns,
    "maintain": cycle.maintain_catalog,
    "append": catalog.append_books,
    "apply-edits": catalog.apply_updates,
    "apply-changes": catalog.apply_change_set,
    "refresh": catalog.refresh_catalog,
    "compact": catalog.compact_catalog,
    "clean-legacy": imports.clean_legacy_tables,
    "check-lists": imports.check_manual_lists,
    "map-answers": imports.map_provider_records,
    "quarantine": imports.quarantine_records,
    "audit": imports.write_import_audit,
    "submissions": imports.write_submissions,
    "diff": exports.diff_catalogs,
    "shelf-lists": exports.export_shelf_lists,
    "propose-merges": exports.propose_merges,
    "predict-regions": models.predict_regions,
    "suggest-shelves": models.suggest_shelves,
    "learn-matching": models.learn_work_matching,
    "live-stocktake": live_stocktake.run_stocktake,
    "live-unknown-scans": live_stocktake.track_unknown_scans,
    "live-import": live_catalog.follow_editions,
    "live-edits": live_catalog.follow_edits,
    "live-responses": responses.cache_responses,
    "live-events": monitors.label_feed,
    "live-rates": monitors.monitor_scan_rates,
    "live-progress": monitors.monitor_shelf_progress,
    "live-identify": monitors.identify_unknown_scans,
}

# Parameters of any other type, such as a service or code lists, can only be passed from Python.
_OPTION_TYPES = {str: str, int: int, int | None: int, float: float}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="shelfwright", description="Build and maintain a library catalogue."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_arguments(
            commands.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    query = commands.add_parser(
        "query", help="Show a named query's first rows, or write all of them."
    )
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument("data_dir")
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command using `spark` or a new session. Streaming jobs block until the query terminates."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfwright").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    spark = spark or build_session(f"shelfwright {command}", settings)
    if command == "query":
        _run_query(spark, **arguments)
        return
    if "interval" in arguments:
        arguments["pace"] = TriggerConfig(
            arguments.pop("interval"), arguments.pop("files_per_batch")
        )
    result = JOBS[command](spark, **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(f"{result.root} is at version {result.version}")


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name.endswith("feeds"):
            parser.add_argument(
                name, type=lambda text: text.split(","), help="folders, comma-separated"
            )
        elif default is parameter.empty:
            parser.add_argument(name, type=parameter.annotation)
        elif parameter.annotation is TriggerConfig:
            parser.add_argument(
                "--interval",
                help="keep running, with a batch this often, e.g. '10 seconds'",
            )
            parser.add_argument("--files-per-batch", type=int)
        elif parameter.annotation is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif parameter.annotation in _OPTION_TYPES:
            parser.add_argument(
                option, type=_OPTION_TYPES[parameter.annotation], default=default
            )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> None:
    result = discover_queries()[name](spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
