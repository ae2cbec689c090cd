"""The command line: refresh or inspect a warehouse, run a query, update a table in place, or follow an inbox."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import customer_keys, late_rankings, refresh, tables
from ledgerloom.jobs.contract_edits import ContractLedger
from ledgerloom.jobs.reconciliation import reconcile_layers
from ledgerloom.operators.audits import audit_primary_key
from ledgerloom.queries import all_queries
from ledgerloom.queries.books import QueryContext
from ledgerloom.session import (
    option_name,
    session_options,
    session_settings,
    start_session,
)
from ledgerloom.settings import Settings
from ledgerloom.sources.csv_files import scan_csv, write_csv
from ledgerloom.sources.landing import archive_source, landing_source
from ledgerloom.sources.tables import INPUT_SCHEMAS, read_input
from ledgerloom.storage.folders import SharedPath
from ledgerloom.storage.warehouse import Warehouse
from ledgerloom.streaming.edited_revenue import EditedRevenueStream
from ledgerloom.streaming.receivables import ReceivablesStream
from ledgerloom.streaming.revenue_files import RevenueFilesStream
from ledgerloom.streaming.seller_daily import SellerDailyStream
from ledgerloom.streaming.target_reached import TargetReachedStream

STREAMS = {
    "revenue_files": RevenueFilesStream,
    "seller_daily": SellerDailyStream,
    "receivables": ReceivablesStream,
    "edited_revenue": EditedRevenueStream,
    "target_reached": TargetReachedStream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, which defaults to the process arguments, and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark, args = start_session(options.master), vars(options)
    config_keys = ["warehouse", *[field.name for field in fields(Settings)]]
    with session_options(
        spark, {option_name(name): args[name] for name in config_keys if args.get(name)}
    ):
        options.run(spark, options)


def _load_expense_rules(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    """Load and validate expense rules from `--rules`, falling back to the input directory. Return None if absent."""
    data_dir = options.data or options.archive
    if options.rules:
        rules = scan_csv(spark, options.rules, INPUT_SCHEMAS["expense_rules"])
    elif data_dir and (SharedPath(spark, data_dir) / "expense_rules.parquet").exists():
        rules = read_input(spark, data_dir, "expense_rules")
    else:
        return None
    if violation := audit_primary_key(rules, ["nome_despesa"]).first():
        raise SystemExit(
            f"the expense rules hold a {violation.problem} name: {violation.nome_despesa!r}"
        )
    return rules


def _run_extract(run: refresh.Refresh, options: argparse.Namespace) -> None:
    if not (options.landing or options.archive):
        refresh.extract_row_tables(run, options.data)
        return
    files = (landing_source if options.landing else archive_source)(
        run.spark, options.landing or options.archive
    )
    if options.data:
        refresh.extract_group(run, options.data, files)
    else:
        refresh.extract_files(run, files)


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    if not (options.landing or options.archive or options.data):
        raise SystemExit("name the sheets to load with --landing, --archive or --data")
    warehouse = Warehouse(
        spark, options.warehouse, options.database, options.table_format
    )
    run = refresh.Refresh(
        warehouse,
        _load_expense_rules(spark, options),
        session_settings(spark),
        options.run_id,
    )
    print(f"run {run.run_id}, attempt {run.log.attempt}", flush=True)
    try:
        _run_extract(run, options)
    except refresh.NoValidFilesError as error:
        raise SystemExit(str(error)) from None
    refresh.transform_silver(run)
    refresh.load_gold(run)
    finished = run.log.finished()
    tables.build_load_report(warehouse, finished).orderBy("table_name").show(
        len(finished), truncate=False
    )
    failed_checks = (
        reconcile_layers(warehouse, run.settings).filter("NOT balanced").collect()
    )
    if failed_checks:
        raise SystemExit(f"the layers do not reconcile: {failed_checks}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result = all_queries()[options.name](spark, options.data)
    if options.csv:
        write_csv(result, options.csv)
    elif options.parquet:
        result.write.parquet(options.parquet)
    else:
        result.show()


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(
        spark, options.warehouse, options.database, options.table_format
    )
    warehouse.sql(options.text).show(options.rows, truncate=False)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    ctx = QueryContext(spark, options.data)
    folder = SharedPath(spark, options.folder)
    load_number = options.number
    match options.table, load_number:
        case "contracts", 1:
            ContractLedger(folder).load(ctx.table("contract_rows"))
        case "contracts", _:
            ContractLedger(folder).merge(
                f"load-{load_number}", ctx.table("contract_edits")
            )
        case "ranking", 1:
            late_rankings.start_ranking(
                late_rankings.ranking_table(folder), ctx.contracts(), ctx.settings
            )
        case "ranking", _:
            table = late_rankings.ranking_table(folder)
            late_rankings.restate(
                table, f"load-{load_number}", ctx.contracts(), ctx.settings
            )
        case "customers", _:
            customer_sources = ctx.table("contract_rows"), ctx.sale_rows()
            customer_keys.extend_customers(
                customer_keys.customer_table(folder), load_number, *customer_sources
            )


def _run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    ContractLedger(SharedPath(spark, options.folder)).compact()


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    inbox = SharedPath(spark, options.inbox)
    folder = SharedPath(spark, options.folder)
    stream = STREAMS[options.name](inbox, folder, session_settings(spark))
    if stream.starts_from:
        if not options.data:
            raise SystemExit(
                f"{options.name} starts from {stream.starts_from}: name its folder with --data"
            )
        stream.prepare(read_input(spark, options.data, stream.starts_from))
    stream.start(options.every).awaitTermination()
    stream.result().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the queries")

    common = argparse.ArgumentParser(add_help=False)
    settings = common.add_argument_group("business parameters")
    for field in fields(Settings):
        settings.add_argument(
            f"--{field.name.replace('_', '-')}", help=f"default: {field.default}"
        )

    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    storage.add_argument(
        "--database",
        default="ledgerloom",
        help="catalog database that they are registered in",
    )
    storage.add_argument(
        "--table-format",
        default="parquet",
        help="a file format, such as parquet or orc",
    )

    command = commands.add_parser(
        "refresh", parents=[storage, common], help="rebuild bronze, silver and gold"
    )
    command.set_defaults(run=_run_refresh)
    source = command.add_mutually_exclusive_group()
    source.add_argument("--landing", help="folder of CSV and XLSX files")
    source.add_argument(
        "--archive", help="folder with the files packed into csv_exports and workbooks"
    )
    command.add_argument(
        "--data", help="folder of row tables; beside files, all are loaded as one group"
    )
    command.add_argument(
        "--rules", help="CSV file of expense names and their categories, with a header"
    )
    command.add_argument(
        "--run-id", help="give that of an interrupted run to resume it"
    )

    command = commands.add_parser(
        "query", parents=[common], help="run one query, and show or export its result"
    )
    command.set_defaults(run=_run_query)
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument("--data", required=True, help="folder of input tables")
    command.add_argument(
        "--warehouse", help="where to keep the tables that the query replaces"
    )
    output = command.add_mutually_exclusive_group()
    output.add_argument("--csv", help="new folder to export the result to")
    output.add_argument("--parquet", help="new folder to export the result to")

    command = commands.add_parser(
        "sql", parents=[storage], help="answer SQL over the stored tables"
    )
    command.set_defaults(run=_run_sql)
    command.add_argument("text", metavar="SQL")
    command.add_argument("--rows", type=int, default=50, help="how many rows to show")

    command = commands.add_parser(
        "load", parents=[common], help="take one load of new rows into a stored table"
    )
    command.set_defaults(run=_run_load)
    command.add_argument("table", choices=["contracts", "customers", "ranking"])
    command.add_argument(
        "--data", required=True, help="folder of input tables with this load's rows"
    )
    command.add_argument("--folder", required=True, help="folder of the stored table")
    command.add_argument(
        "--number",
        type=int,
        required=True,
        help="1 starts the table; a repeated number is ignored",
    )

    command = commands.add_parser(
        "compact", help="fold the merged loads of edits into the stored contracts"
    )
    command.set_defaults(run=_run_compact)
    command.add_argument(
        "--folder", required=True, help="folder of the stored contracts"
    )

    command = commands.add_parser(
        "stream", parents=[common], help="take in what has arrived in an inbox"
    )
    command.set_defaults(run=_run_stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("--inbox", required=True, help="folder in which files arrive")
    command.add_argument(
        "--folder", required=True, help="folder for the stream's checkpoint and tables"
    )
    command.add_argument(
        "--data", help="folder of input tables, for a stream that starts from one"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser
