"""Command-line interface for scheduled pipeline jobs and ad hoc queries."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.operators.cleaning import SilverRules
from tillhouse.plans import (
    audits,
    bronze,
    compaction,
    gate,
    gold,
    history,
    lookups,
    marts,
    medallion,
    repairs,
    silver,
    summary,
    withdrawals,
)
from tillhouse.plans.runs import Counts, Run, archive_run_log, read_run_log
from tillhouse.queries.catalog import QUERIES
from tillhouse.schema import DAILY_STAR
from tillhouse.session import build_session
from tillhouse.sources.api import SALE_DOCUMENT_PATHS, SALE_EVENT_PATHS
from tillhouse.sources.erp import OrderSystem
from tillhouse.sources.landing import CRLF, LandingFolder
from tillhouse.sources.warehouse import Warehouse, open_tables
from tillhouse.streaming import loads

# The steps that need no input from outside the warehouse.
STEPS: dict[str, Callable[..., Counts]] = {
    "silver": silver.merge,
    "silver-gate": gate.load,
    "silver-rebuild": silver.rebuild,
    "silver-upsert": repairs.apply_latest_deliveries,
    "date-repair": repairs.reread_dates,
    "gold": gold.merge,
    "gold-daily-star": partial(gold.merge, star=DAILY_STAR),
    "gold-corrections": gold.apply_corrections,
    "dashboard": marts.refresh_dashboard,
    "slicer-cube": marts.refresh_slicer_cube,
    "export": marts.export_star,
    "calendar": marts.refresh_calendar,
    "customer-history": marts.refresh_customer_history,
    "monthly-summary": summary.update,
    "lookup-tables": lookups.refresh,
    "routing": audits.route_bronze,
    "indicators": audits.record_load_indicators,
    "quarantine": audits.follow_up_quarantine,
    "constraint-check": audits.check_silver_constraints,
    "orphan-check": audits.check_orphans,
    "discards": audits.keep_discarded_sales,
    "lineage": audits.trace_lineage,
    "health": audits.record_health,
    "volume-alerts": audits.raise_volume_alerts,
    "log-archive": archive_run_log,
    "compaction": compaction.compact_all,
}
_JSON_SCHEMAS = {"api": SALE_DOCUMENT_PATHS, "events": SALE_EVENT_PATHS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Jobs print their row counts as JSON and raise on failure."""
    args = _build_parser().parse_args(argv)
    args.handler(args)


def _receive(args: argparse.Namespace) -> None:
    """Validate each landing file and archive its raw lines for auditing before a load."""
    source_metadata = {
        name: getattr(args, name)
        for name in ("source_system", "source_version", "sent_by")
    }
    print(
        json.dumps(
            medallion.validate_and_archive_files(
                _create_run(args), _build_landing_folder(args), **source_metadata
            )
        )
    )


def _load(args: argparse.Namespace) -> None:
    """Load a folder of CSV files through Bronze, Silver and Gold, then refresh the dashboard."""
    print(
        json.dumps(
            medallion.load_and_refresh_dashboard(
                _create_run(args),
                _build_landing_folder(args),
                _build_silver_rules(args),
                args.full_refresh,
            )
        )
    )


def _stream(args: argparse.Namespace) -> None:
    """Run the load as a streaming job that processes each file only once."""
    warehouse = _create_run(args).warehouse
    folder = dataclasses.replace(
        _build_landing_folder(args), files_per_batch=args.files_per_batch
    )
    job = loads.build_dashboard_job(warehouse.spark, folder, _build_silver_rules(args))
    job.start(warehouse, args.every, args.feed).awaitTermination()


def _ingest(args: argparse.Namespace) -> None:
    """Append a folder of saved API responses or an ERP extract to Bronze."""
    run = _create_run(args)
    if args.origin in _JSON_SCHEMAS:
        counts = run.step_once(
            "bronze",
            args.folder,
            bronze.load_documents,
            args.folder,
            _JSON_SCHEMAS[args.origin],
        )
    else:
        order_system = OrderSystem.from_parquet(run.warehouse.spark, args.folder)
        counts = run.step_once(
            "bronze", args.folder, bronze.load_order_system, order_system
        )
    print(json.dumps(counts))


def _catch_up(args: argparse.Namespace) -> None:
    """Process pending Bronze loads through to Gold after a failure or an ingest."""
    print(
        json.dumps(
            medallion.process_pending_loads(
                _create_run(args), _build_silver_rules(args)
            )
        )
    )


def _withdraw(args: argparse.Namespace) -> None:
    """Roll back a faulty load in Silver and Gold. Its Bronze rows are retained."""
    print(
        json.dumps(
            _create_run(args).step(
                "withdrawal",
                withdrawals.withdraw_load,
                args.faulty_load,
                _build_silver_rules(args),
            )
        )
    )


def _evidence(args: argparse.Namespace) -> None:
    """Show the given customers' sales and their source records, as of the last lookup-tables step."""
    _write_or_show_result(
        lookups.get_customer_audit_trail(
            Warehouse(build_session(), args.data).snapshot(), args.customers
        ),
        args,
    )


def _adopt(args: argparse.Namespace) -> None:
    """Initialize a warehouse from existing Parquet tables without copying them."""
    run = _create_run(args)
    print(
        json.dumps(
            run.step(
                "adopt", history.adopt, open_tables(run.warehouse.spark, args.data)
            )
        )
    )


def _step(args: argparse.Namespace) -> None:
    """Run individual steps in the given order, stopping at the first failure."""
    run = _create_run(args)
    available_options = {
        "rules": _build_silver_rules(args),
        "strict": args.strict,
        "warehouse": run.warehouse,
    }
    for name in args.names:
        step_params = inspect.signature(STEPS[name]).parameters
        options = {
            key: value for key, value in available_options.items() if key in step_params
        }
        if "run_log" in step_params:
            options["run_log"] = read_run_log(run.warehouse)
        print(json.dumps({name: run.step(name, STEPS[name], **options)}))


def _query(args: argparse.Namespace) -> None:
    """Run a named, read-only query."""
    _write_or_show_result(
        QUERIES[args.name](build_session(), args.data, **dict(args.parameters)), args
    )


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the stored tables."""
    spark = build_session()
    tables = (
        open_tables(spark, args.data)
        if args.as_of is None
        else Warehouse(spark, args.data).snapshot(args.as_of)
    )
    tables.create_views()
    _write_or_show_result(spark.sql(args.statement), args)


def _log(args: argparse.Namespace) -> None:
    """Show all step attempts in the run log, most recent first."""
    _write_or_show_result(
        read_run_log(Warehouse(build_session(), args.data)).orderBy(
            "run_id", ascending=False
        ),
        args,
    )


def _unused(args: argparse.Namespace) -> None:
    """List folders referenced only by old versions, without deleting them."""
    warehouse = Warehouse(build_session(), args.warehouse)
    for folder in warehouse.folders_unused_since(max(warehouse.version - args.keep, 0)):
        print(folder)


def _list(args: argparse.Namespace) -> None:
    """List the available queries with their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _create_run(args: argparse.Namespace) -> Run:
    run = Run(Warehouse(build_session(), args.warehouse), args.feed)
    return dataclasses.replace(run, load_id=args.load_id) if args.load_id else run


def _build_landing_folder(args: argparse.Namespace) -> LandingFolder:
    line_separator = CRLF if args.crlf_only or args.multiline else None
    return LandingFolder(
        args.landing, line_separator, args.encoding, multiline=args.multiline
    )


def _build_silver_rules(args: argparse.Namespace) -> SilverRules:
    return SilverRules(**dict.fromkeys(args.rule, True))


def _write_or_show_result(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.save(args.output, format=args.format, header=True)
    else:
        result_df.show(args.rows, truncate=False)


def _parse_parameter(text: str) -> tuple[str, Any]:
    """Split ``name=value`` and parse the value as JSON, falling back to an ISO datetime, then a string."""
    name, _, value = text.partition("=")
    for parse in (json.loads, datetime.fromisoformat):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="A layered retail warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    make_parent_parser = partial(argparse.ArgumentParser, add_help=False)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    job_options = make_parent_parser()
    job_options.add_argument("warehouse", help="the warehouse's root folder")
    job_options.add_argument(
        "--feed", default=Run.feed, help="the name under which the run is logged"
    )
    job_options.add_argument(
        "--load-id", help="the id of the stopped run that this one continues"
    )
    rule_options = make_parent_parser()
    rule_names = [rule.name for rule in dataclasses.fields(SilverRules)]
    rule_options.add_argument(
        "--rule",
        action="append",
        default=[],
        choices=rule_names,
        help="switch a cleaning rule on",
    )
    file_options = make_parent_parser()
    file_options.add_argument("landing", help="the folder of CSV files")
    file_options.add_argument(
        "--encoding", default=LandingFolder.encoding, choices=["UTF-8", "ISO-8859-1"]
    )
    file_options.add_argument(
        "--crlf-only", action="store_true", help="let a quoted field hold a line feed"
    )
    file_options.add_argument(
        "--multiline",
        action="store_true",
        help="let a quoted field hold any line break, CRLF included",
    )
    report_options = make_parent_parser()
    report_options.add_argument(
        "data", help="a warehouse, or a folder of <table>.parquet"
    )
    report_options.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its start",
    )
    report_options.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    report_options.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )

    receive_parser = add_command("receive", _receive, job_options, file_options)
    for option in ("--source-system", "--source-version", "--sent-by"):
        receive_parser.add_argument(option, help="recorded with every line")
    load_parser = add_command("load", _load, job_options, file_options, rule_options)
    load_parser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild Silver and the facts from all of Bronze",
    )
    stream_parser = add_command(
        "stream", _stream, job_options, file_options, rule_options
    )
    stream_parser.add_argument(
        "--every",
        help='keep polling at this interval, such as "1 hour", instead of ending when done',
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog this many files at a time",
    )
    ingest_parser = add_command("ingest", _ingest, job_options)
    ingest_parser.add_argument("origin", choices=[*_JSON_SCHEMAS, "erp"])
    ingest_parser.add_argument("folder")
    add_command("catch-up", _catch_up, job_options, rule_options)
    add_command("withdraw", _withdraw, job_options, rule_options).add_argument(
        "faulty_load", help="its _load_id in Bronze"
    )
    add_command("adopt", _adopt, job_options).add_argument(
        "data", help="a folder of <table>.parquet"
    )
    step_parser = add_command("step", _step, job_options, rule_options)
    step_parser.add_argument(
        "names", nargs="+", choices=STEPS, metavar="name", help=", ".join(STEPS)
    )
    step_parser.add_argument(
        "--strict", action="store_true", help="let a check fail the run"
    )
    query_parser = add_command("query", _query, report_options)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument(
        "parameters",
        nargs="*",
        type=_parse_parameter,
        help="such as year=2024 or region=null",
    )
    sql_parser = add_command("sql", _sql, report_options)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--as-of",
        type=int,
        metavar="VERSION",
        help="read an earlier version of the warehouse",
    )
    add_command("evidence", _evidence, report_options).add_argument(
        "customers", nargs="+", metavar="customer_id"
    )
    add_command("log", _log, report_options)
    unused_parser = add_command("unused", _unused)
    unused_parser.add_argument("warehouse", help="the warehouse's root folder")
    unused_parser.add_argument(
        "--keep",
        type=int,
        default=1000,
        help="how many versions before the latest stay readable",
    )
    add_command("list", _list)
    return parser
