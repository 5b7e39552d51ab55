"""Load, maintain and query an order warehouse."""

import argparse
import csv
import inspect
import logging
import sys
from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.errors import DataQualityError
from starloom.functions.csv_fields import DATE_FORMATS, DEFAULT_DATE_FORMAT
from starloom.jobs import JOBS
from starloom.maintenance.corrections import (
    QUARANTINED_LINES,
    merge_staged,
    replay_quarantined_lines,
)
from starloom.maintenance.dimensions import update_dimensions
from starloom.maintenance.incremental import import_warehouse, load_increment
from starloom.maintenance.repair import repair_geography
from starloom.marts.core import refresh_marts
from starloom.marts.refresh import refresh_months
from starloom.model import FACT_ORDERS
from starloom.plans.daily import load_through
from starloom.plans.load import PHASES, rebuild_warehouse, resume_load, table_summary
from starloom.plans.reset import reset_warehouse
from starloom.quality.freshness import mart_freshness, summarize_freshness
from starloom.quality.sanity import check_warehouse
from starloom.reporting import logger
from starloom.reports.export import (
    MART_REPORTS,
    STAR_REPORTS,
    export_warehouse,
    stored_report,
)
from starloom.runtime import build_session, pin, pin_columnar
from starloom.sources.csv_files import INFER_DATE_FORMAT, CsvFolder
from starloom.sources.tables import SCHEMAS
from starloom.sources.warehouse import Warehouse
from starloom.staging.lines import deduplicate_wide_lines
from starloom.staging.load import load_staging
from starloom.star.layout import (
    DRILLDOWN_KEYS,
    facts_table_for_key,
    fetch_facts,
    store_by_key,
)
from starloom.star.schema import Star
from starloom.streaming.runner import StreamSettings
from starloom.streaming.tables import follow_customers, follow_facts, follow_order_files
from starloom.streaming.totals import (
    follow_deliveries,
    follow_late_rates,
    follow_monthly_revenue,
)

_EXTRACT_STREAMS = {
    "facts": follow_facts,
    "customers": follow_customers,
    "revenue": follow_monthly_revenue,
    "late-rates": follow_late_rates,
    "monitor": follow_deliveries,
}

_ARG_CHOICES = {
    "job": JOBS,
    "stream": ["staging", *_EXTRACT_STREAMS],
    "report": [*MART_REPORTS, *STAR_REPORTS],
    "key": DRILLDOWN_KEYS,
}


def _read_extract(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(SCHEMAS["order_extract"]).parquet(args.extract)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.target, args.prefix)


def _parse_month(text: str) -> str:
    month = datetime.strptime(text, "%Y-%m")
    return f"{month.year}-{month.month}"


def _write_output(df: DataFrame, args: Namespace) -> None:
    """Write the full result as Parquet, or print it as CSV one partition at a time."""
    if args.output:
        df.write.parquet(args.output)
    else:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.toLocalIterator())


def _cmd_stage(spark: SparkSession, args: Namespace) -> None:
    """Replace the staging table from a folder of Latin-1 CSV files."""
    load_staging(CsvFolder(args.folder, args.date_format), _get_warehouse(spark, args))


def _cmd_rebuild(spark: SparkSession, args: Namespace) -> None:
    """Reset the warehouse and build all ten tables from a folder of CSV files."""
    warehouse = _get_warehouse(spark, args)
    rebuild_warehouse(CsvFolder(args.folder, args.date_format), warehouse)
    table_summary(warehouse).show(truncate=False)


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Start a full load from a Parquet extract, or resume the one with this run id."""
    resume_load(
        _get_warehouse(spark, args),
        _read_extract(spark, args),
        args.run_id,
        args.stop_after,
    )


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    """Import an exported star schema and its watermarks into the warehouse."""
    import_warehouse(spark, args.data_dir, _get_warehouse(spark, args))


def _cmd_increment(spark: SparkSession, args: Namespace) -> None:
    """Append the batches delivered after the last watermark."""
    load_increment(_get_warehouse(spark, args), _read_extract(spark, args))


def _cmd_merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert an extract into the dimensions and the fact table, then replay quarantined lines."""
    warehouse = _get_warehouse(spark, args)
    staged_df = pin_columnar(deduplicate_wide_lines(_read_extract(spark, args)))
    with warehouse.together() as transaction:
        update_dimensions(transaction, staged_df)
        merge_staged(transaction, staged_df)
    replay_quarantined_lines(warehouse)


def _cmd_replay(spark: SparkSession, args: Namespace) -> None:
    """Replay lines quarantined by earlier merges that can now be loaded."""
    warehouse = _get_warehouse(spark, args)
    if warehouse.exists(QUARANTINED_LINES):
        replay_quarantined_lines(warehouse)


def _cmd_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge and audit batches after the watermark, refresh the marts and advance the watermark."""
    load_through(_get_warehouse(spark, args), _read_extract(spark, args), args.through)


def _cmd_repair(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the geography dimension and re-key the affected facts."""
    repair_geography(_get_warehouse(spark, args))


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that incremental loads have added to the fact table."""
    _get_warehouse(spark, args).compact(FACT_ORDERS)


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three marts from the star schema, or only selected months of the monthly mart."""
    warehouse = _get_warehouse(spark, args)
    if args.months:
        refresh_months(warehouse, Star.from_warehouse(warehouse), args.months)
    else:
        refresh_marts(warehouse)


def _cmd_check(spark: SparkSession, args: Namespace) -> None:
    """Validate the star schema and mart freshness; exit with a non-zero status on failure."""
    warehouse = _get_warehouse(spark, args)
    result = check_warehouse(warehouse)
    freshness_df = pin(summarize_freshness(mart_freshness(warehouse)))
    for summary_df in (result.checks, freshness_df):
        summary_df.show(truncate=False)
    if not result.passed:
        raise DataQualityError(
            "The warehouse has orphans, dangling keys or repeated keys."
        )
    if not freshness_df.filter("NOT is_current").isEmpty():
        raise DataQualityError("The marts are behind the star; refresh them.")


def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Generate one report or finding from the stored marts or star schema."""
    _write_output(stored_report(_get_warehouse(spark, args), args.report), args)


def _cmd_export(spark: SparkSession, args: Namespace) -> None:
    """Validate the warehouse and export its marts and their reports as files for dashboards."""
    if not export_warehouse(_get_warehouse(spark, args), args.destination):
        raise DataQualityError(
            "The export was written, but the warehouse fails its checks."
        )


def _cmd_drill(spark: SparkSession, args: Namespace) -> None:
    """Fetch the facts for the given key values from a fact table copy optimized for that key."""
    warehouse = _get_warehouse(spark, args)
    copy_metadata = warehouse.publication(facts_table_for_key(args.key))
    if (
        copy_metadata is None
        or copy_metadata.published_at < warehouse.publication(FACT_ORDERS).published_at
    ):
        store_by_key(warehouse, warehouse.read(FACT_ORDERS), args.key)
    _write_output(fetch_facts(warehouse, args.key, args.values), args)


def _cmd_reset(spark: SparkSession, args: Namespace) -> None:
    """Drop all mart, fact, dimension and staging tables, and verify that none remain."""
    reset_warehouse(_get_warehouse(spark, args))


def _cmd_follow(spark: SparkSession, args: Namespace) -> None:
    """Stream a folder into the warehouse: CSV files for staging, otherwise Parquet extracts."""
    warehouse = _get_warehouse(spark, args)
    checkpoint = f"{warehouse.location}/checkpoints/{args.stream}"
    settings = StreamSettings(checkpoint, args.files_per_batch, args.interval)
    if args.stream == "staging":
        query = follow_order_files(
            warehouse, CsvFolder(args.folder, args.date_format), settings
        )
    else:
        stream_df = (
            settings.reader(spark).schema(SCHEMAS["order_extract"]).parquet(args.folder)
        )
        query = _EXTRACT_STREAMS[args.stream](warehouse, stream_df, settings)
    query.awaitTermination()


def _cmd_sql(spark: SparkSession, args: Namespace) -> None:
    """Query the stored tables, such as marts.mart_monthly_revenue, with Spark SQL."""
    _write_output(spark.sql(args.statement), args)


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    """Run one job on a folder of input tables."""
    job_kwargs = {"target": _get_warehouse(spark, args)} if args.target else {}
    _write_output(JOBS[args.job](spark, args.data_dir, **job_kwargs), args)


def _parse_args(argv: list[str] | None) -> Namespace:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    parser.add_argument(
        "--prefix", default="", help="put before the name of each database"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            choices = _ARG_CHOICES.get(positional)
            help_text = ", ".join(choices) if choices else None
            subparser.add_argument(
                positional, choices=choices, metavar=positional, help=help_text
            )
        return subparser

    stage_parser = add_command("stage", _cmd_stage, "folder", "target")
    rebuild_parser = add_command("rebuild", _cmd_rebuild, "folder", "target")
    load_parser = add_command("load", _cmd_load, "extract", "target", "run_id")
    load_parser.add_argument("--stop-after", choices=PHASES)
    add_command("import", _cmd_import, "data_dir", "target")
    add_command("increment", _cmd_increment, "extract", "target")
    add_command("merge", _cmd_merge, "extract", "target")
    add_command("replay", _cmd_replay, "target")
    daily_parser = add_command("daily", _cmd_daily, "extract", "target")
    daily_parser.add_argument(
        "--through", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add_command("repair", _cmd_repair, "target")
    add_command("compact", _cmd_compact, "target")
    refresh_parser = add_command("refresh", _cmd_refresh, "target")
    refresh_parser.add_argument(
        "--months", nargs="+", type=_parse_month, metavar="YYYY-MM"
    )
    add_command("check", _cmd_check, "target")
    add_command("reset", _cmd_reset, "target")
    follow_parser = add_command("follow", _cmd_follow, "stream", "folder", "target")
    follow_parser.add_argument("--files-per-batch", type=int)
    follow_parser.add_argument(
        "--interval", help='keep running, with a batch every "5 minutes" or so'
    )
    report_parser = add_command("report", _cmd_report, "report", "target")
    add_command("export", _cmd_export, "target", "destination")
    drill_parser = add_command("drill", _cmd_drill, "target", "key")
    drill_parser.add_argument("values", nargs="+", type=int)
    sql_parser = add_command("sql", _cmd_sql, "statement")
    run_parser = add_command("run", _cmd_run, "job", "data_dir")
    run_parser.add_argument(
        "--target", help="keep what the job stores in this warehouse folder"
    )
    for ingest_parser in (stage_parser, rebuild_parser, follow_parser):
        formats = [*DATE_FORMATS, INFER_DATE_FORMAT]
        ingest_parser.add_argument(
            "--date-format", choices=formats, default=DEFAULT_DATE_FORMAT
        )
    for query_parser in (report_parser, drill_parser, sql_parser, run_parser):
        query_parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )

    args = parser.parse_args(argv)
    if args.action is _cmd_run and args.target:
        if "target" not in inspect.signature(JOBS[args.job]).parameters:
            parser.error(f"{args.job} keeps nothing, so it takes no --target")
    return args


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit status, which is 1 if a data quality check fails."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    # Stored tables must be visible to later commands, so they need a persistent catalog.
    needs_metastore = args.action is not _cmd_run or args.target
    spark = SparkSession.getActiveSession() or build_session(
        settings={"spark.sql.catalogImplementation": "hive"} if needs_metastore else {}
    )
    try:
        args.action(spark, args)
    except DataQualityError as error:
        logger.error("%s", error)
        return 1
    return 0
