"""CSV exports formatted for spreadsheet applications using the Czech locale."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit, translate
from pyspark.sql.types import DecimalType, StructField

from parcelspark.sources.delimited import BYTE_ORDER_MARK, CsvFormat, split_records
from parcelspark.sources.filesystem import SUCCESS_MARKER_OPTIONS, escape_glob

# Spreadsheets are limited to about a million rows and slow down well before that.
ROWS_PER_FILE = 100_000

_CSV_FORMAT = CsvFormat("utf-8", "\n")
_WRITE_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "header": True,
    "emptyValue": "",
    "lineSep": _CSV_FORMAT.line_end,
    "dateFormat": "dd.MM.yyyy",
    "timestampNTZFormat": "dd.MM.yyyy HH:mm",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_spreadsheet_csv(
    df: DataFrame, directory: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write CSV files to a new directory, with semicolons, decimal commas and day-first dates.

    Each file starts with a byte-order mark and a header.
    """
    first_column, *other_columns = df.columns
    formatted_df = df.select(*map(_format_field, df.schema)).toDF(
        BYTE_ORDER_MARK + first_column, *other_columns
    )
    formatted_df.write.options(
        **_WRITE_OPTIONS, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=rows_per_file
    ).csv(directory)


def read_exported_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read each record of an export verbatim into a ``line`` column."""
    files_df = (
        spark.read.format("binaryFile").load(escape_glob(directory)).select("content")
    )
    return split_records(files_df, _CSV_FORMAT).select(col("record_text").alias("line"))


def _format_field(field: StructField) -> Column:
    value = col(field.name)
    if not isinstance(field.dataType, DecimalType):
        return value
    pattern = "0." + "#" * field.dataType.scale
    return translate(call_function("format_number", value, lit(pattern)), ".", ",")
