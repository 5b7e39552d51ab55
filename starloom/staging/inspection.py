"""Profiling and data quality checks for the raw order files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from starloom.functions import csv_fields
from starloom.functions.text import literal
from starloom.model import ORDER_TIME, SHIPPING_TIME, UNSTAGED_COLUMNS
from starloom.operators.ordered import Ordered, running_count
from starloom.runtime import pin
from starloom.sources.warehouse import Table, Warehouse
from starloom.staging.records import IS_ACCEPTED, IS_REJECTED, OrderFiles

MALFORMED_RECORDS = Table("audit", "faulty_records")

_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_BIGINT_DIGITS = 18


def _unparseable_date_sql(index: int, problem: str) -> str:
    value_sql = f"values[{index}]"
    return f"""
        CASE WHEN {IS_ACCEPTED} AND {value_sql} IS NOT NULL
                  AND {csv_fields.cast_field(value_sql, "timestamp_ntz")} IS NULL
             THEN struct('{problem}' AS problem, {value_sql} AS bad_value)
        END"""


def find_malformed_records(files: OrderFiles) -> DataFrame:
    """Return one row per record and problem, with the record's 1-based line number in its file."""
    problems_sql = f"""
        array_compact(array(
            if(_shape != 'sound', struct(_shape AS problem, string(NULL) AS bad_value), NULL),
            {_unparseable_date_sql(0, "bad_order_date")},
            {_unparseable_date_sql(1, "bad_shipping_date")}))"""
    lines = files.classified([ORDER_TIME, SHIPPING_TIME]).withColumn(
        "problems", expr(problems_sql)
    )
    # Line numbering needs every line, but only malformed lines need to keep their raw bytes.
    pruned = lines.selectExpr(
        "file_name",
        "line_id",
        "problems",
        "if(size(problems) > 0, raw_line, NULL) AS raw_line",
    )
    numbered = (
        Ordered.by(pin(pruned), ["file_name"], ["line_id"])
        .scan(line_no=running_count())
        .rows
    )
    return numbered.selectExpr("file_name", "line_no", "inline(problems)", "raw_line")


def infer_schema(files: OrderFiles) -> DataFrame:
    """Return one row per normalized column name, with the narrowest type that fits its values."""
    records = files.classified().filter(IS_ACCEPTED)
    fields = records.selectExpr(
        "inline(arrays_zip(names, fields)) AS (column_name, field)"
    )
    values = fields.filter(f"{csv_fields.null_if_missing('field')} IS NOT NULL")
    counts = values.groupBy("column_name").agg(
        expr("count(*) AS value_count"),
        expr(
            f"count_if(field < ':' AND field RLIKE {literal(_PLAIN_NUMBER)}) AS number_count"
        ),
        expr(f"""
            count_if(contains(field, '.')
                     OR octet_length(field) - int(startswith(field, '-')) > {_BIGINT_DIGITS})
            AS beyond_bigint"""),
    )
    names = files.headers.selectExpr("explode(array_distinct(names)) AS column_name")
    columns = names.groupBy("column_name").agg(count("*").alias("file_count"))
    inferred_type = expr("""
        CASE WHEN number_count < value_count THEN 'string'
             WHEN value_count > 0 AND beyond_bigint = 0 THEN 'bigint'
             ELSE 'double'
        END AS inferred_type""")
    is_staged = (~col("column_name").isin(*UNSTAGED_COLUMNS)).alias("staged")
    profile = columns.join(counts, "column_name", "left").fillna(0)
    return profile.select(
        "column_name",
        "file_count",
        "value_count",
        "number_count",
        inferred_type,
        is_staged,
    )


def check_extract_records(
    spark: SparkSession, data_dir: str, target: Warehouse | None = None
) -> DataFrame:
    """List malformed records and unparseable dates by file and line, so they can be fixed upstream.

    The raw records are stored unchanged in ``audit.faulty_records``.
    """
    malformed = find_malformed_records(OrderFiles.from_archive(spark, data_dir))
    return (
        (target or Warehouse.scratch(spark))
        .store(MALFORMED_RECORDS, malformed)
        .drop("raw_line")
    )


def infer_extract_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the raw files' columns and infer their types from all values, without sampling."""
    return infer_schema(OrderFiles.from_archive(spark, data_dir))


def ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw file's columns and records, as an ingestion summary for the data provider."""
    lines = OrderFiles.from_archive(spark, data_dir).classified()
    return lines.groupBy("file_name").agg(
        expr("coalesce(max(array_size(names)), 0) AS column_count"),
        expr("count(*) AS line_count"),
        expr(f"count_if({IS_ACCEPTED}) AS accepted_records"),
        expr("count_if(_shape = 'short_record') AS padded_records"),
        expr(f"count_if({IS_REJECTED}) AS rejected_records"),
    )


def normalize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header name to its normalized name, to track schema drift between exports."""
    headers = OrderFiles.from_archive(spark, data_dir).headers
    name_mappings = headers.selectExpr(
        "file_name",
        "inline(array_distinct(arrays_zip(written_names, names))) AS (header_name, column_name)",
    )
    return name_mappings.groupBy("header_name", "column_name").agg(
        (~col("column_name").isin(*UNSTAGED_COLUMNS)).alias("staged"),
        count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's date ranges and its counts of parsed, missing and unparseable dates.

    An upstream date format change shows up here as a file full of unparseable values.
    """
    dates = OrderFiles.from_archive(spark, data_dir).date_texts()
    dates = dates.withColumn(
        "time", expr(csv_fields.cast_field("text", "timestamp_ntz"))
    )
    return dates.groupBy("file_name", "column_name").agg(
        expr("count(time) AS parsed"),
        expr("count(*) - count(text) AS missing"),
        expr("count(text) - count(time) AS unreadable"),
        expr("min(time) AS earliest"),
        expr("max(time) AS latest"),
    )


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's date formats, so that no file loads with all of its dates null.

    A ``CsvFolder`` with the date format ``infer`` is staged using the formats selected here.
    """
    return OrderFiles.from_archive(spark, data_dir).date_formats()
