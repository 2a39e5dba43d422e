"""The command line: load exports into a warehouse, look after it, and query it."""

import argparse
import datetime
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import plans
from tallyhouse.etl import EtlRun, run_etl, run_etl_into_database
from tallyhouse.operators import integrity
from tallyhouse.operators.cleaning import CleaningRules
from tallyhouse.operators.dimensions import CALENDAR_END, CALENDAR_START
from tallyhouse.reports import metrics, views
from tallyhouse.session import start_session
from tallyhouse.sources.csv_folders import UnreadableFiles
from tallyhouse.sources.database import Database
from tallyhouse.sources.exports import export_parquet
from tallyhouse.star import Star
from tallyhouse.warehouse import loader, maintenance
from tallyhouse.warehouse.store import Warehouse

MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made jobs by name: the public functions of ``plans`` that return a DataFrame."""
    names = [
        entry.name
        for entry in pkgutil.iter_modules(plans.__path__)
        if entry.name[0] != "_"
    ]
    modules = [importlib.import_module(f"{plans.__name__}.{name}") for name in names]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if name[0] != "_"
        and job.__module__ == module.__name__
        and inspect.signature(job).return_annotation is DataFrame
    }


def _etl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Profile, clean, export and load a CSV file or a folder of them."""
    run = run_etl(
        spark,
        args.input,
        args.output,
        args.warehouse,
        rules=CleaningRules(date_policy=args.date_policy),
        skip_loaded=args.skip_loaded,
        keep_extra_columns=args.keep_extra_columns,
    )
    _print_load_summary(run)
    if args.db:
        Database(args.db).publish(Warehouse(spark, args.warehouse).star())


def _append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean CSV files and add them to a relational database, keeping all that it holds."""
    places = args.input, args.output, args.rejected, Database(args.db)
    _print_load_summary(
        run_etl_into_database(spark, *places, rules=CleaningRules(args.date_policy))
    )


def _print_load_summary(run: EtlRun) -> None:
    run.profile.orderBy("column_name").show(MAX_DISPLAY_ROWS, truncate=False)
    print(f"Loaded {run.facts.count()} sales; rejected {run.rejected.count()} records.")


def _metric(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a dashboard metric as JSON records."""
    star = _load_star_schema(spark, args)
    if args.name == "sales_by_month":
        result = metrics.sales_by_month(star.fact_sales, star.dim_date)
    elif args.name == "top_customers":
        result = metrics.top_customers(star.fact_sales, star.dim_customer, args.limit)
    else:
        result = metrics.pending_summary(star.fact_sales)
    records = result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    for (record,) in records.toLocalIterator():
        print(record)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over the four tables and the four views."""
    views.register_all(_load_star_schema(spark, args))
    _export_or_show(spark.sql(args.query), args.save)


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Report row counts and broken constraints; fail if a fact has no parent."""
    star = _load_star_schema(spark, args)
    for check in (
        integrity.row_counts,
        integrity.uniqueness,
        integrity.rule_violations,
    ):
        check(star).show(MAX_DISPLAY_ROWS, truncate=False)
    orphans = integrity.find_orphan_keys(star).count()
    print(f"{orphans} keys have no dimension row.")
    return 1 if orphans else 0


def _calendar(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add every absent day of a range to the date dimension."""
    with Warehouse(spark, args.warehouse).change() as change:
        loader.create_star_tables(change)
        added = loader.extend_calendar(change, args.start, args.end)
    print(f"Added {added.count()} days.")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the facts into few files, ordered by date and status."""
    facts = maintenance.compact_facts(Warehouse(spark, args.warehouse))
    print(f"The facts are in {len(facts.inputFiles())} files.")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    _export_or_show(jobs()[args.job](spark, args.data), args.save)


def _load_star_schema(spark: SparkSession, args: argparse.Namespace) -> Star:
    if args.db:
        return Database(args.db).read_star(spark)
    return Warehouse(spark, args.warehouse).star()


def _export_or_show(result: DataFrame, folder: str | None) -> None:
    if folder:
        export_parquet(result, folder)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Command, **details) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        purpose = action.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose, **details)
        added.set_defaults(action=action)
        return added

    def writing(action: Command) -> argparse.ArgumentParser:
        added = command(action)
        added.add_argument("--warehouse", required=True, help="folder of the warehouse")
        return added

    def reading(action: Command) -> argparse.ArgumentParser:
        added = command(action)
        source = added.add_mutually_exclusive_group(required=True)
        source.add_argument("--warehouse", help="folder of the warehouse")
        source.add_argument("--db", help="JDBC URL of a database with the star schema")
        return added

    etl, append = writing(_etl), command(_append)
    for loading in (etl, append):
        loading.add_argument("--input", required=True, help="CSV file or folder")
        loading.add_argument("--output", required=True, help="folder for the clean CSV")
        loading.add_argument("--date-policy", choices=["iso", "legacy"], default="iso")
    append.add_argument(
        "--rejected", required=True, help="folder for the rejected records"
    )
    append.add_argument(
        "--db", required=True, help="JDBC URL of the database to add to"
    )
    etl.add_argument(
        "--db", help="JDBC URL whose tables become a copy of the loaded warehouse"
    )
    etl.add_argument(
        "--skip-loaded", action="store_true", help="leave out stored invoices"
    )
    etl.add_argument(
        "--keep-extra-columns", action="store_true", help="export unknown columns"
    )

    metric = reading(_metric)
    metric.add_argument("name", choices=["sales_by_month", "top_customers", "pending"])
    metric.add_argument("--limit", type=int, default=metrics.TOP_CUSTOMERS)

    sql = reading(_sql)
    sql.add_argument("query")

    reading(_check)
    writing(_compact)

    calendar = writing(_calendar)
    calendar.add_argument(
        "--start", type=datetime.date.fromisoformat, default=CALENDAR_START
    )
    calendar.add_argument(
        "--end", type=datetime.date.fromisoformat, default=CALENDAR_END
    )

    purposes = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in jobs().items()
    }
    listing = "jobs:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in purposes.items()
    )
    run = command(
        _run, epilog=listing, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    run.add_argument("job", choices=purposes, metavar="job")
    run.add_argument(
        "--data", required=True, help="folder with the <table>.parquet files"
    )

    for with_result in (sql, run):
        with_result.add_argument(
            "--save", help="write the whole result to this Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _parser().parse_args(argv)
    try:
        return (
            args.action(SparkSession.getActiveSession() or start_session(), args) or 0
        )
    except (FileNotFoundError, FileExistsError, UnreadableFiles) as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1
