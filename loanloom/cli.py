"""Command-line interface: ``python -m loanloom <command>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal

from loanloom.analytics.catalog import REPORTS
from loanloom.incremental.loads import delivered_since, load_delivery
from loanloom.incremental.loans import (
    STATUS_EDIT_SCHEMA,
    loans_touched_since,
    remap_statuses,
    upsert_loans,
)
from loanloom.incremental.payments import validate_payments
from loanloom.incremental.snapshot import DAILY_TABLES, restate_snapshot
from loanloom.learning import queries as learning
from loanloom.params import Params
from loanloom.plans.build import build, check_stored, table_totals, with_upstream_tables
from loanloom.plans.catalog import (
    CORE_TABLES,
    MARTS,
    MODELS,
    SNAPSHOT,
    get_input_tables,
)
from loanloom.plans.stored import StoredWarehouse, build_marts
from loanloom.plans.warehouse import Warehouse
from loanloom.quality import reports
from loanloom.session import create_session
from loanloom.sources.csv_extracts import load_raw_layer, read_csv
from loanloom.sources.schemas import SOURCE_SCHEMAS
from loanloom.sources.tables import Table
from loanloom.streaming import jobs

_STREAMS = {
    "daily_collections": jobs.daily_collections,
    "current_loans": jobs.current_loans,
    "loan_milestones": jobs.loan_milestones,
    "repayment_allocation": jobs.repayment_allocation,
    "customer_versions": jobs.customer_versions,
    "fund_settlement": jobs.fund_settlement,
}

_CREDIT_MODELS = {
    "first_payment_default": learning.first_payment_default_model,
    "score_calibration": learning.credit_score_calibration,
    "borrower_segments": learning.borrower_segments,
    "expected_credit_loss": learning.expected_credit_loss,
}

_REPORT_NAMESPACE = "reports"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if an error-severity check failed, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    params = Params(
        options.as_of,
        options.utc_offset,
        options.tolerance,
        options.calendar_start,
        options.calendar_end,
        options.local_status_date,
    )
    warehouse = Warehouse(
        create_session(options.master), options.source_dir, options.output_dir, params
    )
    return 1 if options.run(warehouse, options) == "failed" else 0


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    paths = dict(pair.split("=", 1) for pair in options.file)
    load_raw_layer(
        warehouse.spark,
        options.source_dir,
        options.output_dir,
        paths,
        options.single_line,
    )


def _run_build(warehouse: Warehouse, options: argparse.Namespace) -> str:
    tables = with_upstream_tables(*options.select) if options.select else CORE_TABLES
    report = build(
        warehouse,
        tables,
        check=not options.no_checks,
        gated=options.gated,
        resume=options.resume,
    )
    if built_tables := [name for name in tables if report.statuses[name] != "skipped"]:
        table_totals(warehouse, built_tables).show(len(built_tables), truncate=False)
    if options.register is not None:
        warehouse.register(built_tables, prefix=options.register)
    return report.verdict


def _run_check(warehouse: Warehouse, options: argparse.Namespace) -> str:
    results = check_stored(warehouse)
    summary_table = Table(
        warehouse.spark, f"{warehouse.output_dir}/{reports.NAMESPACE}/report"
    )
    summary_table.read().show(len(results), truncate=False)
    return reports.verdict(results)


def _run_marts(warehouse: Warehouse, options: argparse.Namespace) -> None:
    mart_warehouse = build_marts(
        warehouse.spark, warehouse.output_dir, options.select, warehouse.params
    )
    table_totals(mart_warehouse, options.select).show(truncate=False)


def _run_update(warehouse: Warehouse, options: argparse.Namespace) -> str:
    load_delivery(warehouse, delivered_since(warehouse, options.since))
    return _run_check(warehouse, options)


def _run_restate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    tables = [
        name
        for name in DAILY_TABLES
        if name == SNAPSHOT or warehouse.table(name).receipt()
    ]
    restate_snapshot(warehouse, options.days, tables)


def _run_upsert(warehouse: Warehouse, options: argparse.Namespace) -> None:
    upsert_loans(warehouse, loans_touched_since(warehouse, options.since)).groupBy(
        "merge_action"
    ).count().show()


def _run_intake(warehouse: Warehouse, options: argparse.Namespace) -> None:
    accepted, quarantined = validate_payments(warehouse)
    accepted.union(quarantined).groupBy("outcome").count().show()


def _run_remap(warehouse: Warehouse, options: argparse.Namespace) -> None:
    edits = read_csv(warehouse.spark, options.edits, STATUS_EDIT_SCHEMA)
    warehouse.publish(
        _REPORT_NAMESPACE, "remapped_loans", remap_statuses(warehouse, edits)
    ).show(truncate=False)


def _run_report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    warehouse = StoredWarehouse(
        warehouse.spark, warehouse.source_dir, warehouse.output_dir, warehouse.params
    )
    warehouse.keep_shared(
        name for report in options.names for name in get_input_tables(REPORTS[report])
    )
    for name in options.names:
        warehouse.publish(_REPORT_NAMESPACE, name, warehouse.apply(REPORTS[name]))


def _run_fit(warehouse: Warehouse, options: argparse.Namespace) -> None:
    fit_model = _CREDIT_MODELS[options.model]
    scores = fit_model(
        warehouse.spark, warehouse.source_dir, warehouse.output_dir, warehouse.params
    )
    warehouse.publish(_REPORT_NAMESPACE, options.model, scores)


def _run_stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    job = _STREAMS[options.job](warehouse, options.files_per_batch)
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("source_dir", help="folder to read from")
    common.add_argument("output_dir", help="folder to write to")
    common.add_argument(
        "--master", help="Spark master, if the Spark configuration names none"
    )
    common.add_argument(
        "--as-of", type=date.fromisoformat, default=Params.as_of, help="reporting date"
    )
    common.add_argument(
        "--utc-offset",
        type=int,
        default=Params.utc_offset_hours,
        help="hours local time is ahead",
    )
    common.add_argument(
        "--tolerance",
        type=Decimal,
        default=Params.tolerance,
        help="shortfall that counts as paid",
    )
    common.add_argument(
        "--calendar-start", type=date.fromisoformat, default=Params.calendar_start
    )
    common.add_argument(
        "--calendar-end", type=date.fromisoformat, default=Params.calendar_end
    )
    common.add_argument(
        "--local-status-date",
        action="store_true",
        help="turn daily statuses on local dates",
    )

    parser = argparse.ArgumentParser(
        prog="loanloom", description="A peer-to-peer lending warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=description, description=description
        )
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command(
        "load", _load, "load CSV extracts into raw Parquet tables"
    )
    load_parser.add_argument(
        "--file",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="where an extract lies",
    )
    load_parser.add_argument(
        "--single-line",
        nargs="+",
        default=[],
        choices=SOURCE_SCHEMAS,
        metavar="SOURCE",
        help="no breaks in its fields",
    )

    build_parser = add_command("build", _run_build, "build and check the warehouse")
    build_parser.add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        metavar="MODEL",
        help="only these and what they read",
    )
    build_parser.add_argument(
        "--gated",
        action="store_true",
        help="skip everything downstream of a failed check",
    )
    build_parser.add_argument(
        "--resume", action="store_true", help="continue the last build"
    )
    build_parser.add_argument("--no-checks", action="store_true")
    build_parser.add_argument(
        "--register",
        nargs="?",
        const="",
        metavar="PREFIX",
        help="enter the tables in Spark's catalog",
    )

    add_command("check", _run_check, "check the sources and the stored tables")

    marts_parser = add_command(
        "marts",
        _run_marts,
        "build marts from the stored dimensions and facts, opening no source",
    )
    marts_parser.add_argument(
        "--select", nargs="+", choices=MARTS, default=MARTS, metavar="MART"
    )

    update_parser = add_command(
        "update",
        _run_update,
        "load what has arrived into all stored tables, and check them",
    )
    update_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="UTC time of the last load",
    )

    restate_parser = add_command(
        "restate", _run_restate, "replace the last days of the stored daily tables"
    )
    restate_parser.add_argument("--days", type=int, default=30)

    upsert_parser = add_command(
        "upsert",
        _run_upsert,
        "merge the loans that new rows touch into the stored facts",
    )
    upsert_parser.add_argument(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="UTC time of the last load",
    )

    add_command(
        "intake", _run_intake, "store the good payments and the quarantined ones apart"
    )

    remap_parser = add_command(
        "remap", _run_remap, "rebuild the stored tables under an edited status map"
    )
    remap_parser.add_argument("edits", help=f"CSV file of {STATUS_EDIT_SCHEMA}")

    report_parser = add_command(
        "report",
        _run_report,
        "compute reports, from stored tables where they can be, and store them",
    )
    report_parser.add_argument(
        "names",
        nargs="+",
        choices=REPORTS,
        metavar="report",
        help="any of: %(choices)s",
    )

    fit_parser = add_command(
        "fit", _run_fit, "fit a credit model, and store it and its scores"
    )
    fit_parser.add_argument("model", choices=_CREDIT_MODELS)

    stream_parser = add_command(
        "stream", _run_stream, "keep a table current as source files land"
    )
    stream_parser.add_argument("--job", choices=_STREAMS, required=True)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )
    return parser
