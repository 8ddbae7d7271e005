"""The command line: ``python -m feedwright <command>``, or the same through ``spark-submit``."""

import argparse
import dataclasses
import datetime
import importlib
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feedwright.operators.cutover import check_cutover
from feedwright.operators.delimited_shape import infer_layout
from feedwright.operators.derive import with_audit_columns
from feedwright.plans.claims import (
    corrections,
    feed,
    ledger,
    load,
    provider_history,
    providers,
    upkeep,
)
from feedwright.plans.claims.inbox import ClaimInbox
from feedwright.plans.events.evolution import EvolvingTable, load_with_inferred_schema
from feedwright.plans.events.related import (
    EVENT_WITH_GOODS_SCHEMA,
    erase_events,
    load_related_tables,
    rebuild_events,
    reload_events,
)
from feedwright.plans.events.routing import EventTypeRouter
from feedwright.plans.staff import files, quoted
from feedwright.session import build_session
from feedwright.sinks import revisions
from feedwright.sinks.migration import Migration
from feedwright.sinks.tables import append
from feedwright.sources.streams import stream_parquet, stream_topic
from feedwright.sources.tables import LANDING_SCHEMAS, read_landing
from feedwright.sources.text import read_lines
from feedwright.streaming import claims, events, messages
from feedwright.streaming.runner import Progress
from feedwright.workspace import temporary_workspaces

FEEDS = ("claims", "events", "messages", "payments", "profiles", "sensors", "staff")
# Each streaming job, with the landing table whose columns its input has.
STREAMS = {
    "claims.load": ("claim_lines", claims.start_load),
    "claims.quality_counts": ("claim_lines", claims.start_quality_counts),
    "events.parsing": ("event_docs", events.start_parsing),
    "events.related_load": ("event_docs", events.start_related_load),
    "events.field_watch": ("event_docs", events.start_field_watch),
    "messages.decoding": ("topic_messages", messages.start_decoding),
    "messages.dead_letters": ("topic_messages", messages.start_with_dead_letters),
    "messages.deduplication": ("topic_messages", messages.start_deduplication),
    "messages.latest_per_key": ("topic_messages", messages.start_latest_per_key),
    "messages.hourly_totals": ("topic_messages", messages.start_hourly_totals),
}


def get_landing_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job over a folder of landing tables, by ``<feed>.<job>``."""
    jobs = {}
    for name in FEEDS:
        module = importlib.import_module(f"feedwright.plans.{name}.queries")
        for job, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not job.startswith("_"):
                jobs[f"{name}.{job}"] = function
    return jobs


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job over the landing tables, and show its result or store it as Parquet."""
    result = get_landing_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder, or on a Kafka topic."""
    shape, start = STREAMS[args.job]
    if not args.servers:
        rows = stream_parquet(spark, args.input, LANDING_SCHEMAS[shape])
    elif shape == "topic_messages":
        rows = stream_topic(spark, args.servers, args.input)
    else:
        raise SystemExit(f"{args.job} does not read a topic")
    start(rows, args.table, Progress(args.progress, args.interval)).wait()


def load_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all claim files under a path into a claims table and its error table."""
    binding = {"by_header": args.by_header, "by_values": args.by_values}
    options = {
        "repeats": args.repeated_providers,
        "replayable": args.replayable,
        **binding,
    }
    summary = load.load_claim_files(
        spark, args.input, args.table, args.format, args.provider_table, **options
    )
    print(json.dumps(dataclasses.asdict(summary)))


def load_new_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load only the claim files not loaded before, once or at an interval."""
    claims.ClaimStream.from_folder(
        spark,
        args.input,
        args.table,
        Progress(args.progress, args.interval),
        table_format=args.format,
        provider_table=args.provider_table,
    ).start().wait()


def sync_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the new and corrected claim files of a folder by their headers, holding back copies."""
    inbox = ClaimInbox(spark, args.table, args.provider_table)
    if args.withdraw:
        inbox.withdraw(args.withdraw)
    if args.restore:
        inbox.restore(args.restore)
    print(json.dumps(dataclasses.asdict(inbox.sync(args.input))))


def merge_claims(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the landed claim lines into a ledger table, so that corrections replace claims."""
    ledger.merge_claims(read_landing(spark, args.data_dir, "claim_lines"), args.table)


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a range of service days of a claims table from the landed claim lines."""
    valid = feed.parse_valid_claims(read_landing(spark, args.data_dir, "claim_lines"))
    if args.provider_table:
        valid = providers.enrich(valid, args.provider_table)
    upkeep.backfill(
        with_audit_columns(valid, args.data_dir), args.table, args.first, args.last
    )


def load_with_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the landed claim lines, keeping the raw text of bad ones for replay-quarantine."""
    upkeep.load_with_quarantine(
        read_landing(spark, args.data_dir, "claim_lines"),
        args.table,
        args.quarantine_table,
    )


def replay_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair quarantined claim lines and move those that are now valid into the claims table."""
    upkeep.replay_quarantine(spark, args.table, args.quarantine_table).groupBy(
        "recovered"
    ).count().show()


def replay_errors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Repair the bad lines of a replayable file load and move those that are now valid into its table."""
    judged = upkeep.replay_errors(
        spark, args.table, args.provider_table, args.repeated_providers
    )
    judged.groupBy("recovered").count().show()


def withdraw_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the rows of files that were loaded by mistake out of a claims table and its error table."""
    print(
        json.dumps(
            dataclasses.asdict(
                corrections.withdraw_files(spark, args.table, args.files)
            )
        )
    )


def retract_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Undo the merge of some files into a ledger, from the landed claim lines and booked claims."""
    lines, booked = (
        read_landing(spark, args.data_dir, name)
        for name in ("claim_lines", "claim_ledger")
    )
    print(
        json.dumps(
            corrections.retract_files(lines, booked, args.table, args.files)._asdict()
        )
    )


def refresh_providers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the provider columns of stored claims up to date, and print how many rows changed."""
    print(corrections.refresh_providers(spark, args.table, args.provider_table))


def build_provider_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a table hold every version of every provider in a lookup, with its period."""
    provider_history.write_history(spark.table(args.provider_table), args.table)


def migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print how a table differs from a new schema, move it there, and name the table of rows held back."""
    migration = Migration(spark, args.table, args.schema, dict(args.rename))
    changes = migration.changes()
    print(json.dumps(dataclasses.asdict(changes) | {"compatible": changes.compatible}))
    if not args.dry_run:
        print(migration.run())


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a partitioned table."""
    revisions.compact(spark, args.table, args.where)


def list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the files that merges, backfills and compactions have left unused."""
    for file in revisions.list_superseded_files(spark, args.table):
        print(file)


def load_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load files of JSON lines into a table, inferring its schema, and print that."""
    load_with_inferred_schema(spark, args.input, args.table)
    spark.table(args.table).printSchema()


def load_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the landed days of events to a table that gains columns, holding back breaking days."""
    report = EvolvingTable(spark, args.table).load(
        read_landing(spark, args.data_dir, "event_docs")
    )
    report.orderBy("batch_day").show(1000, truncate=False)


def load_related(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the landed events to a table, and each of their arrays to a child table."""
    print(
        json.dumps(
            load_related_tables(
                read_landing(spark, args.data_dir, "event_docs"),
                args.table,
                args.schema,
            )
        )
    )


def reload_related(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the landed events in place of their earlier rows, adding the columns and tables of a wider schema."""
    changes = reload_events(
        read_landing(spark, args.data_dir, "event_docs"), args.table, args.schema
    )
    print(json.dumps({table: change._asdict() for table, change in changes.items()}))


def export_related(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the events of a table and its child tables to a new folder, as lines of nested JSON."""
    rebuild_events(spark, args.table, args.schema).select(
        "doc_id", "event.*"
    ).write.json(args.output)


def erase_related(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete the events that meet a condition from a table and its child tables, and keep them from coming back."""
    print(
        json.dumps(
            erase_events(
                spark.table(args.table).filter(args.where), args.table, args.schema
            )
        )
    )


def route_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the landed events into one typed table per type, and print which holds which."""
    tables = EventTypeRouter(spark, args.table).load(
        read_landing(spark, args.data_dir, "event_docs"), args.member
    )
    for entry in tables.orderBy("event_type").collect():
        print(json.dumps(entry.asDict()))


def compare_payroll_parsers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the payroll lines that the declared layout reads otherwise than the parser for quotes, and count them."""
    cutover = check_cutover(
        read_lines(spark, args.input),
        quoted.parse_payroll_line,
        files.PAYROLL_LAYOUT,
        args.output,
    )
    print(
        json.dumps(
            dataclasses.asdict(cutover.counts) | {"is_safe": cutover.counts.is_safe}
        )
    )


def load_roster(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append roster files to a table; one malformed line fails the load and adds no row."""
    append(files.read_roster(spark, args.input), args.table)


def describe_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the separator, fields and types of unfamiliar delimited files."""
    inferred = infer_layout(read_lines(spark, args.input), args.header)
    inferred.fields.orderBy("position").show(
        len(inferred.layout.fields), truncate=False
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedwright")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="List the jobs that run and stream accept.")

    def command(handler: Callable, *required: str) -> argparse.ArgumentParser:
        name = handler.__name__.replace("_", "-")
        sub = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(handler=handler)
        for option in required:
            sub.add_argument(option, required=True)
        return sub

    sub = command(run, "--data-dir")
    sub.add_argument("job", choices=get_landing_jobs(), metavar="JOB")
    sub.add_argument("--output", help="a new folder for the result")

    streaming = command(stream, "--input", "--table", "--progress")
    streaming.add_argument("job", choices=STREAMS, metavar="JOB")
    streaming.add_argument(
        "--servers", help="Kafka's bootstrap servers; the input is then a topic"
    )
    once = command(load_claims, "--input", "--table")
    incremental = command(load_new_claims, "--input", "--table", "--progress")
    for sub in (streaming, incremental):
        sub.add_argument(
            "--interval", help="keep running, for example every '5 minutes'"
        )
    for sub in (once, incremental):
        sub.add_argument(
            "--format", default="parquet", help="parquet, orc, or delta if installed"
        )
        sub.add_argument(
            "--provider-table", help="a lookup with npi, name and specialty"
        )

    once.add_argument(
        "--replayable",
        action="store_true",
        help="keep the raw text of bad lines for replay-errors",
    )
    once.add_argument(
        "--by-header",
        action="store_true",
        help="take each file's column order from its own headers",
    )
    once.add_argument(
        "--by-values",
        action="store_true",
        help="also overrule headers that the values contradict",
    )
    replay = command(replay_errors, "--table")
    replay.add_argument(
        "--provider-table", help="the lookup, if the table was loaded with one"
    )
    for sub in (once, replay):
        sub.add_argument(
            "--repeated-providers",
            type=providers.Repeats,
            choices=providers.Repeats,
            default="multiply",
        )

    sub = command(backfill, "--data-dir", "--table")
    sub.add_argument(
        "--provider-table", help="the lookup, if the table was loaded with one"
    )
    for option in ("--first", "--last"):
        sub.add_argument(option, required=True, type=datetime.date.fromisoformat)

    sub = command(sync_claims, "--input", "--table")
    sub.add_argument(
        "--provider-table", help="a lookup with npi, name, specialty and updated_at"
    )
    sub.add_argument(
        "--withdraw",
        nargs="+",
        metavar="FILE",
        help="first take these files out, and keep them out",
    )
    sub.add_argument(
        "--restore",
        nargs="+",
        metavar="FILE",
        help="take up withdrawn or held files again",
    )

    sub = command(migrate, "--table", "--schema")
    sub.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("OLD", "NEW")
    )
    sub.add_argument(
        "--dry-run", action="store_true", help="only print the differences"
    )

    for sub in (
        command(withdraw_files, "--table"),
        command(retract_files, "--data-dir", "--table"),
    ):
        sub.add_argument(
            "files", nargs="+", metavar="FILE", help="a name without folder"
        )
    command(refresh_providers, "--table", "--provider-table")
    command(build_provider_history, "--provider-table", "--table")
    loads = [(load_related, "--data-dir"), (reload_related, "--data-dir")]
    for handler, option in (
        *loads,
        (export_related, "--output"),
        (erase_related, "--where"),
    ):
        command(handler, option, "--table").add_argument(
            "--schema", default=EVENT_WITH_GOODS_SCHEMA, help="DDL text"
        )
    command(route_events, "--data-dir", "--table").add_argument(
        "--member", default="event", help="names the type"
    )
    command(compare_payroll_parsers, "--input", "--output")
    command(compact, "--table").add_argument(
        "--where", default="TRUE", help="a partition filter"
    )
    command(merge_claims, "--data-dir", "--table")
    command(load_with_quarantine, "--data-dir", "--table", "--quarantine-table")
    command(replay_quarantine, "--table", "--quarantine-table")
    command(list_superseded, "--table")
    command(load_json, "--input", "--table")
    command(load_events, "--data-dir", "--table")
    command(load_roster, "--input", "--table")
    command(describe_files, "--input").add_argument(
        "--header", help="the header line, if the files have one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "jobs":
        streams = {name: start for name, (_, start) in STREAMS.items()}
        for command, jobs in (("run", get_landing_jobs()), ("stream", streams)):
            for name, job in jobs.items():
                print(f"{command:7}{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedwright").setLevel(logging.INFO)
    with temporary_workspaces():
        args.handler(build_session(f"feedwright {args.command}", args.master), args)
