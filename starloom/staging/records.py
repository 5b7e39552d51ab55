"""Parse raw lines into CSV records, using each file's own header."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
)

from starloom.errors import DataQualityError
from starloom.functions import csv_fields
from starloom.functions.text import identifier, literal
from starloom.model import ORDER_COLUMNS, ORDER_TIME, SHIPPING_TIME, UNSTAGED_COLUMNS
from starloom.operators.joins import Lookup, join_lookups, lookup, total_bytes
from starloom.reporting import logger
from starloom.runtime import pin, pin_columnar, pin_with_metrics
from starloom.sources.csv_files import INFER_DATE_FORMAT, CsvFolder
from starloom.sources.tables import read_archived_lines

# Short records are padded with nulls; the other two malformed shapes cannot be parsed reliably.
IS_ACCEPTED = "_shape IN ('sound', 'short_record')"
IS_REJECTED = "_shape IN ('unclosed_quote', 'surplus_fields')"

DATE_COLUMNS = (ORDER_TIME, SHIPPING_TIME)

# Exceeding this many distinct column names indicates that data rows are being read as headers.
MAX_COLUMNS = 2000

_DECODED_LINE = "decode(raw_line, 'ISO-8859-1')"


class OrderFiles:
    """Order files represented as rows of (file_name, line_id, raw_line).

    A file's first non-empty line is its header. Files may differ in the order, spelling and set
    of their columns, so ``headers`` has one row per file; only the distinct names, which define the
    schema, are collected to the driver. Unless line numbers are stable across scans
    (``has_line_numbers``), a header cannot be identified again and is classified as a data record.
    """

    def __init__(self, lines: DataFrame, has_line_numbers: bool = True):
        self.lines = lines
        self._is_header = "line_id = header_id" if has_line_numbers else "false"
        non_empty_line_id = "CASE WHEN octet_length(raw_line) > 0 THEN line_id END"
        # Including collect_set makes Spark use hash aggregation instead of sorting the raw lines.
        first_lines = lines.groupBy(col("file_name").alias("file")).agg(
            expr("collect_set(file_name)[0] AS file_name"),
            expr(f"min({non_empty_line_id}) AS header_id"),
            expr(f"min_by(raw_line, {non_empty_line_id}) AS raw_line"),
        )
        headers = first_lines.selectExpr(
            "file_name",
            "header_id",
            f"{csv_fields.split_fields(_DECODED_LINE)} AS written_names",
        ).selectExpr(
            "*",
            f"transform(written_names, name -> {csv_fields.normalize_column_name('name')}) AS names",
        )
        self.headers, metrics = pin_with_metrics(
            headers,
            files=count("*"),
            size=total_bytes(headers),
            ambiguous=expr("min(if(array_distinct(names) != names, file_name, NULL))"),
        )
        self.file_count = metrics["files"]
        self._headers_size = metrics["size"]
        self._ambiguous_file = metrics["ambiguous"]

    @classmethod
    def from_archive(cls, spark: SparkSession, data_dir: str) -> "OrderFiles":
        """Read the order files directly from the line archive in ``data_dir``."""
        return cls(read_archived_lines(spark, data_dir))

    def staged_columns(self) -> list[str]:
        """Return the known staging columns, followed by any unknown columns found in the files."""
        names = self.headers.select(explode("names")).distinct().take(MAX_COLUMNS + 1)
        if len(names) > MAX_COLUMNS:
            raise DataQualityError(
                f"Over {MAX_COLUMNS} columns are named; is a header missing?"
            )
        known_columns = [name for name in ORDER_COLUMNS if name not in UNSTAGED_COLUMNS]
        return known_columns + sorted(
            name for (name,) in names if name not in ORDER_COLUMNS
        )

    def require_distinct_names(self) -> None:
        """Raise if a header has duplicate column names after normalization."""
        if self._ambiguous_file is not None:
            raise DataQualityError(
                f"Two columns of {self._ambiguous_file} have the same name."
            )

    def classified(self, columns: Sequence[str] = ()) -> DataFrame:
        """Return every line with its ``_shape``, its ``fields`` and the ``values`` of ``columns``.

        The shape is null for headers and empty lines. It is computed without splitting the line,
        so jobs that use neither array avoid the cost of building them.
        """
        indexes_sql = ", ".join(
            f"array_position(names, {literal(name)}) - 1" for name in columns
        )
        layouts = self.headers.selectExpr(
            "file_name",
            "header_id",
            "names",
            "size(names) AS width",
            f"CAST(array({indexes_sql}) AS ARRAY<INT>) AS slots",
        )
        layout_lookup = Lookup(layouts, ["file_name"], "inner", self._headers_size)
        shape_sql = f"""
            CASE WHEN text = '' OR {self._is_header} THEN NULL
                 WHEN {csv_fields.has_unclosed_quote("skeleton")} THEN 'unclosed_quote'
                 ELSE elt(int(sign({csv_fields.field_count("skeleton")} - width)) + 2,
                          'short_record', 'sound', 'surplus_fields')
            END"""
        value_sql = csv_fields.null_if_missing("get(fields, slot)")
        # The explode() generator blocks predicate pushdown. If pushed down, a filter on the shape
        # would decode and scan the line again for every reference to it in the expression.
        return (
            join_lookups(self.lines, [layout_lookup], spread_by="line_id")
            .selectExpr("*", f"{_DECODED_LINE} AS text")
            .selectExpr("*", f"{csv_fields.strip_quoted_sections('text')} AS skeleton")
            .selectExpr("*", f"explode(array({shape_sql})) AS _shape")
            .selectExpr("*", f"{csv_fields.split_fields('text')} AS fields")
            .selectExpr("*", f"transform(slots, slot -> {value_sql}) AS values")
            .select(
                "file_name",
                "line_id",
                "raw_line",
                "_shape",
                "names",
                "fields",
                "values",
            )
        )

    def date_texts(self) -> DataFrame:
        """Unpivot accepted records' dates into rows of (file_name, line_id, column_name, text)."""
        pairs = ", ".join(
            f"'{name}', values[{index}]" for index, name in enumerate(DATE_COLUMNS)
        )
        unpivot_sql = f"stack({len(DATE_COLUMNS)}, {pairs}) AS (column_name, text)"
        records = self.classified(DATE_COLUMNS).filter(IS_ACCEPTED)
        return records.selectExpr("file_name", "line_id", unpivot_sql)

    def date_formats(self) -> DataFrame:
        """Return parse statistics per file, date column and format, flagging the ``chosen`` format.

        The chosen format is the first one that matches the column's first parseable value. Logs a
        warning if another format parses more values.
        """
        candidates_sql = ", ".join(
            f"struct({rank} AS rank, '{name}' AS date_format, "
            f"{csv_fields.cast_field('text', 'timestamp_ntz', name)} AS time)"
            for rank, name in enumerate(csv_fields.DATE_FORMATS)
        )
        columns = explode(lit(list(DATE_COLUMNS))).alias("column_name")
        raw_dates = self.date_texts().unionByName(
            self.headers.select("file_name", columns), True
        )
        parsed_dates = raw_dates.selectExpr("*", f"inline(array({candidates_sql}))")
        format_stats = parsed_dates.groupBy(
            "file_name", "column_name", "date_format", "rank"
        ).agg(
            expr("count(time) AS readable_count"),
            expr("count(text) - count(time) AS unreadable_count"),
            expr("min(time) AS earliest"),
            expr("max(time) AS latest"),
            expr("min(if(time IS NULL, NULL, line_id)) AS first_line"),
        )
        column_window = Window.partitionBy("file_name", "column_name")
        priority = expr("if(first_line IS NULL, NULL, struct(first_line, rank))")
        is_chosen = coalesce(
            priority == F.min(priority).over(column_window), lit(False)
        )
        has_better_format = col("readable_count") < F.max("readable_count").over(
            column_window
        )
        format_stats, warning_metrics = pin_with_metrics(
            format_stats.withColumns(
                {"chosen": is_chosen, "doubtful": is_chosen & has_better_format}
            ),
            count=count_if("doubtful"),
            example=expr(
                "min(if(doubtful, concat(column_name, ' of ', file_name), NULL))"
            ),
        )
        if warning_metrics["count"]:
            message = "Another format reads more of %(count)d date columns, such as %(example)s"
            logger.warning(message, warning_metrics)
        return format_stats.drop("rank", "first_line", "doubtful")

    def typed_lines(self, columns: Sequence[str] | None, date_format: str) -> DataFrame:
        """Like ``records``, but including headers and empty lines, whose ``_shape`` is null."""
        columns = columns or self.staged_columns()
        lines = self.classified(columns)
        if date_format == INFER_DATE_FORMAT:
            pairs = collect_list(struct("column_name", "date_format"))
            format_map = map_from_entries(pairs).alias("formats")
            file_formats = (
                self.date_formats()
                .filter("chosen")
                .groupBy("file_name")
                .agg(format_map)
            )
            lines = lookup(lines, file_formats, ["file_name"], "line_id")
        cast_exprs = [
            f"{_cast_field_sql(f'values[{index}]', name, date_format)} AS {identifier(name or '_unnamed')}"
            for index, name in enumerate(columns)
        ]
        return lines.selectExpr(
            *cast_exprs,
            "file_name AS _source_file",
            "line_id AS _source_line",
            "_shape",
            f"if({IS_REJECTED}, raw_line, NULL) AS _raw_line",
        )

    def records(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return all data records with typed columns (default: all staged) and lineage metadata.

        Columns missing from a file are null for its records, and unknown columns remain strings.
        Use ``accepted`` and ``get_rejected_records`` to split the result.
        """
        return self.typed_lines(columns, csv_fields.DEFAULT_DATE_FORMAT).filter(
            "_shape IS NOT NULL"
        )


def _cast_field_sql(field: str, column: str, date_format: str) -> str:
    data_type = ORDER_COLUMNS.get(column, "string")
    if column not in DATE_COLUMNS or date_format != INFER_DATE_FORMAT:
        return csv_fields.cast_field(field, data_type, date_format)
    cases = (
        f"WHEN '{f}' THEN {csv_fields.cast_field(field, data_type, f)}"
        for f in csv_fields.DATE_FORMATS
    )
    return f"CASE formats['{column}'] {' '.join(cases)} END"


def parse_folder(folder: CsvFolder, scanned: DataFrame) -> tuple[int, DataFrame]:
    """Return the scanned file count and ``records``, parsed once and saved to scratch files."""
    files = OrderFiles(folder.lines(scanned), folder.has_line_numbers)
    files.require_distinct_names()
    lines = pin_columnar(files.typed_lines(None, folder.date_format))
    lines = lines if folder.has_line_numbers else _number_data_lines(lines)
    return files.file_count, lines.filter("_shape IS NOT NULL")


def _number_data_lines(lines: DataFrame) -> DataFrame:
    """Number materialized lines using each input split's row count, and drop each file's header."""
    split_key = ["_source_file", "_split"]
    lines = lines.withColumn("_split", col("_source_line.split_start"))
    lines = lines.withColumn("_source_line", col("_source_line.place"))
    splits = lines.groupBy(*split_key).agg(
        expr("count(*) AS size"),
        expr("max(_source_line) AS last_place"),
        expr("min(if(_shape IS NULL, NULL, _source_line)) AS first_filled"),
    )
    file_window = Window.partitionBy("_source_file")
    last_line = F.sum("size").over(file_window.orderBy("_split"))
    splits = splits.withColumn("_shift", last_line - col("last_place"))
    header_line = expr("min(first_filled + _shift)").over(file_window).alias("_header")
    return (
        lookup(
            lines,
            pin(splits.select(*split_key, "_shift", header_line)),
            split_key,
            "_source_line",
        )
        .withColumn("_source_line", expr("_source_line + _shift"))
        .filter("_source_line > _header")
        .drop("_split", "_shift", "_header")
    )


def accepted(records: DataFrame) -> DataFrame:
    """Return the well-formed records and the null-padded short records."""
    return records.filter(IS_ACCEPTED).drop("_shape", "_raw_line")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return each rejected record's raw bytes, source file, line id and rejection reason."""
    return records.filter(IS_REJECTED).selectExpr(
        "_source_file AS file_name",
        "_source_line AS line_id",
        "_shape AS problem",
        "_raw_line AS raw_line",
    )
