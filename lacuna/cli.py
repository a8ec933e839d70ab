"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lacuna import schemas
from lacuna.jobs import (
    backfill,
    gap_table,
    lookups,
    messages,
    reasons,
    registration,
    reports,
    responses,
    staging,
    upkeep,
)
from lacuna.models import causes, closure
from lacuna.models import queries as model_queries
from lacuna.plans import queries as plan_queries
from lacuna.session import build_session
from lacuna.sources.lists import read_list_files
from lacuna.storage.scratch import scratch_scope
from lacuna.storage.state import Snapshot, StateStore
from lacuna.streaming import gaps, monitors, service
from lacuna.streaming.runner import read_stream

_WRITER_MODULES = (
    backfill,
    causes,
    closure,
    gap_table,
    messages,
    monitors,
    reasons,
    registration,
    reports,
    staging,
    upkeep,
)
STORED_TABLES = {
    table.name: table
    for module in (schemas, service, *_WRITER_MODULES)
    for table in vars(module).values()
    if isinstance(table, schemas.Table)
}


def show(state: Snapshot, table: str) -> DataFrame:
    """Read a stored table, such as the quarantine records or audit findings."""
    if table not in state.tables:
        raise lookups.BadRequest(
            f"no table {table!r}; the store has {', '.join(sorted(state.tables)) or 'none'}"
        )
    return state.read(STORED_TABLES[table])


BATCH_COMMANDS: dict[str, Callable] = {
    "bootstrap": upkeep.bootstrap,
    "audit": upkeep.audit,
    "compact": upkeep.compact,
    "superseded": upkeep.superseded_folders,
    "show": show,
    "deregister": upkeep.deregister,
    "onboard": registration.onboard,
    "onboard-lists": registration.onboard_lists,
    "store-tolerances": registration.store_tolerances,
    "backfill": backfill.repair_all,
    "queue-backfill": backfill.send_as_messages,
    "drain-backfill": backfill.send_and_drain,
    "rebuild": gap_table.rebuild,
    "load-granules": staging.load_granule_files,
    "route": messages.route_to_queues,
    "apply-ingests": messages.apply_ingests,
    "apply-deletions": messages.apply_deletions,
    "apply-queues": messages.apply_queues,
    "track-retries": messages.track_retries,
    "redrive": messages.redrive,
    "add-reasons": reasons.add_reasons,
    "gaps": lookups.time_gaps,
    "reasons": lookups.known_gaps,
    "answer-gaps": responses.answer_gaps,
    "answer-reasons": responses.answer_reasons,
    "gap-documents": responses.gap_documents,
    "reason-documents": responses.reason_documents,
    "report": reports.write_reports,
    "refresh-reports": reports.refresh_reports,
    "report-on-topic": reports.report_on_topic,
    "serve-reports": reports.serve_reports,
    "fetch-report": lookups.gap_report,
    "predict-closure": closure.predict_closure,
    "suggest-causes": causes.suggest_causes,
}
STREAM_COMMANDS: dict[str, Callable] = {
    "run-service": service.run_service,
    "maintain": gaps.maintain_from_queues,
    "follow-topic": gaps.maintain_from_topic,
    "follow-ingests": gaps.shrink_by_ingests,
    "follow-backfill": gaps.backfill_with_live,
    "follow-log": gaps.follow_event_log,
    "watch-deletions": monitors.warn_of_deletions,
    "watch-traffic": monitors.count_hourly_traffic,
    "watch-silence": monitors.watch_for_silence,
}
ANALYSES: dict[str, Callable] = {
    name: function
    for module in (plan_queries, model_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
}

# Job parameters supplied as paths to Parquet tables.
_INPUT_TABLES = {
    "collections": schemas.COLLECTIONS,
    "events": schemas.GRANULE_EVENTS,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "messages": schemas.QUEUE_MESSAGES,
    "catalog": schemas.CATALOG_COLLECTIONS,
    "pages": schemas.GRANULE_PAGES,
    "posts": schemas.POST_REQUESTS,
    "gets": schemas.GET_REQUESTS,
}
# argparse settings keyed by type annotation; other types are parsed as strings.
_OPTION_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "int | None": {"type": int},
    "bool": {"action": "store_true"},
    "datetime": {"type": datetime.fromisoformat},
    "datetime | None": {"type": datetime.fromisoformat},
    "timedelta": {"type": lambda days: timedelta(days=float(days)), "metavar": "DAYS"},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="lacuna", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in (BATCH_COMMANDS | STREAM_COMMANDS).items():
        _add_command(subparsers.add_parser, name, job)
    analyse_parser = subparsers.add_parser(
        "analyse", help="Run an analysis over the Parquet tables in one folder."
    )
    analysis_subparsers = analyse_parser.add_subparsers(
        required=True, metavar="ANALYSIS"
    )
    for name, analysis in ANALYSES.items():
        _add_command(analysis_subparsers.add_parser, name, analysis)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lacuna").setLevel(logging.INFO)
    spark = build_session(f"lacuna {options.command}")
    parameters = inspect.signature(options.job).parameters
    try:
        with scratch_scope(spark):
            _handle_result(
                options.job(
                    **{
                        name: _resolve_argument(spark, name, options)
                        for name in parameters
                    }
                ),
                options,
            )
    except lookups.BadRequest as error:
        raise SystemExit(f"bad request: {error}") from error


def _handle_result(result: object, options: argparse.Namespace) -> None:
    match result:
        case StreamingQuery():
            result.awaitTermination()
        case Snapshot():
            print(f"{result.store.root} is at version {result.version}")
        case DataFrame() if options.output:
            result.write.parquet(options.output)
        case DataFrame():
            result.show(truncate=False)
        case list():
            for line in result:
                print(line)


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, job: Callable
) -> None:
    description = inspect.getdoc(job)
    signature = inspect.signature(job)
    parser = add_parser(name, help=description.splitlines()[0], description=description)
    for parameter in signature.parameters.values():
        if parameter.name != "spark":
            _add_option(parser, parameter)
    if signature.return_annotation == "StreamingQuery":
        parser.add_argument(
            "--once",
            dest="interval",
            action="store_const",
            const=None,
            help="catch up and stop",
        )
    if signature.return_annotation == "DataFrame":
        parser.add_argument(
            "--output",
            help="new folder for the result as Parquet; otherwise its top is shown",
        )
    parser.set_defaults(job=job)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "state" if parameter.name == "store" else parameter.name.replace("_", "-")
    default = (
        datetime.now(UTC).replace(tzinfo=None)
        if parameter.name == "as_of"
        else parameter.default
    )
    option_kwargs = (
        {"required": True}
        if default is inspect.Parameter.empty
        else {"default": default}
    )
    parser.add_argument(
        f"--{flag}",
        dest=parameter.name,
        **option_kwargs,
        **_OPTION_KWARGS_BY_TYPE.get(parameter.annotation, {}),
    )


def _resolve_argument(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> object:
    """Convert a parsed option to the value expected by the job parameter ``name``."""
    value = getattr(options, name, None)
    match name:
        case "spark":
            return spark
        case "store":
            return StateStore(spark, value)
        case "state" | "reports":
            return StateStore(spark, value).snapshot()
        case "lists":
            return read_list_files(spark, value)
        case "export" if value:
            return {
                table: spark.read.parquet(f"{value}/{table.name}.parquet")
                for table in schemas.CORE_TABLES
            }
        case _ if name in _INPUT_TABLES and options.command in STREAM_COMMANDS:
            return read_stream(spark, _INPUT_TABLES[name], value)
        case _ if name in _INPUT_TABLES:
            return spark.read.schema(_INPUT_TABLES[name].schema).parquet(value)
    return value
