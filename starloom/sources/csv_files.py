"""Folders of raw Latin-1 order files, read as rows of (file_name, line_id, raw_line)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from starloom.functions.csv_fields import DEFAULT_DATE_FORMAT

# Sentinel for date_format: infer each file's date format from its values.
INFER_DATE_FORMAT = "infer"


@dataclass(frozen=True)
class CsvFolder:
    """A folder of plain CSV files whose paths determine delivery order.

    Large files are read in parallel splits, so a scan cannot assign line numbers. ``line_id`` holds
    the split offset and a monotonically increasing ``place``, and is not stable across scans.
    """

    path: str
    date_format: str = DEFAULT_DATE_FORMAT

    has_line_numbers = False
    # Provenance columns used to sort parsed records into delivery order.
    delivery_order = ("_source_file", "_source_line")

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        """Read the folder as text, in batch or streaming mode. The source does not decode bytes."""
        return reader.text(self.path, recursiveFileLookup=True).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split_start",
            "binary(value) AS raw_line",
        )

    def lines(self, scanned_df: DataFrame) -> DataFrame:
        """Project the scanned rows to ``line_id``, ``file_name`` and ``raw_line``."""
        line_id_expr = (
            "struct(split_start, monotonically_increasing_id() AS place) AS line_id"
        )
        return scanned_df.selectExpr(line_id_expr, "file_name", "raw_line")


class NumberedCsvFolder(CsvFolder):
    """Files restored from a line archive: one subfolder per file, lines prefixed with ``line_id``.

    Storing the position on each line lets files of any size be written as parallel part files, and
    preserves delivery order even for files received at the same time.
    """

    has_line_numbers = True
    delivery_order = ("_source_line",)

    def land(self, lines_df: DataFrame) -> None:
        """Append complete files to the folder, preserving their Latin-1 encoding."""
        # Percent-encode with ~ instead of % to avoid double escaping in paths and URIs.
        encoded_name = "replace(replace(url_encode(file_name), '*', '%2A'), '%', '~')"
        output_df = lines_df.selectExpr(
            f"concat('file-', {encoded_name}) AS export",
            "concat(line_id, ',', string(raw_line)) AS value",
        )
        output_df.hint("rebalance", "export").write.mode("append").partitionBy(
            "export"
        ).text(self.path)

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        text_df = reader.text(self.path, recursiveFileLookup=True)
        return text_df.select("value", "_metadata.file_path")

    def lines(self, scanned_df: DataFrame) -> DataFrame:
        comma_pos = "instr(value, ',')"
        encoded_name = (
            "substring_index(substring_index(file_path, '/export=file-', -1), '/', 1)"
        )
        return scanned_df.selectExpr(
            f"bigint(left(value, {comma_pos} - 1)) AS line_id",
            f"url_decode(replace({encoded_name}, '~', '%')) AS file_name",
            f"substring(binary(value), {comma_pos} + 1) AS raw_line",
        )
