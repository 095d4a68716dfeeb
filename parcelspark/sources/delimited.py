"""Parsers for semicolon-delimited files stored in a binary ``content`` column.

Spark's CSV source cannot read bytes from a column or number its records, so records and fields
are parsed with regular expressions inside the JVM. A double-quoted field may contain delimiters,
line breaks and doubled quotes. Backslash is not an escape character.

The scan functions preserve the other columns of the file table and add ``record_no``. A record
with the wrong field count has null values, a ``reason`` and its raw ``record_text``.

``scan_csv_positional`` also accepts the output of ``scan_records`` instead of a file table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    ltrim,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    translate,
    when,
)

from parcelspark.functions.text import trim_white_space
from parcelspark.operators.columns import compute_once
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import has_few_splits, save
from parcelspark.operators.validation import REASON_COLUMN
from parcelspark.settings import get_parallelism
from parcelspark.sources.filesystem import escape_glob

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_NON_ASCII_BYTES = bytes(range(0x80, 0x100))
_UNQUOTED_FIELD_PATTERNS = {"\n": r"[^;\n]*+", "\r\n": r"(?:[^;\r]++|\r(?!\n))*+"}


@dataclass(frozen=True)
class CsvFormat:
    """A CSV file's encoding (UTF-8 or a single-byte code page) and line ending."""

    encoding: str
    line_end: str

    def decode(self, content: Column) -> Column:
        """Decode file content to a string, stripping any byte-order mark."""
        if self.encoding == "utf-8":
            return ltrim(content.cast("string"), lit(BYTE_ORDER_MARK))
        # Spark decodes other code pages only under a session-wide legacy setting.
        return translate(
            F.decode(content, "iso-8859-1"),
            _NON_ASCII_BYTES.decode("iso-8859-1"),
            _NON_ASCII_BYTES.decode(self.encoding, errors="replace"),
        )

    def records(self, text: Column) -> Column:
        """Split text into records, including the header and skipping empty lines."""
        return regexp_extract_all(text, lit(self._record), 1)

    def header(self, text: Column) -> Column:
        """Return the trimmed header names from the first record."""
        return transform(
            self.fields(regexp_extract(text, self._record, 1)), trim_white_space
        )

    def fields(self, record: Column) -> Column:
        """Split a record into fields and unquote them."""

        def unquote(field: Column) -> Column:
            length = F.length(field)
            is_quoted = field.startswith('"') & field.endswith('"') & (length > 1)
            unquoted = replace(substring(field, 2, length - 2), lit('""'), lit('"'))
            return when(is_quoted, unquoted).otherwise(field)

        raw_fields = regexp_extract_all(
            concat(record, lit(";")), lit(f"({self._field});"), 1
        )
        return when(record.contains('"'), transform(raw_fields, unquote)).otherwise(
            split(record, ";")
        )

    @property
    def _field(self) -> str:
        quoted_pattern = rf'"(?:[^"]++|"")*+"(?=;|{self.line_end}|\z)'
        return f"(?>{quoted_pattern}|{_UNQUOTED_FIELD_PATTERNS[self.line_end]})"

    @property
    def _record(self) -> str:
        return rf"\G(?:{self.line_end})*+(?!\z)({self._field}(?:;{self._field})*+)"


def split_records(files_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Explode files into one row per non-header record, with ``record_no`` and ``record_text``."""
    records = posexplode(csv_format.records(csv_format.decode(col("content"))))
    numbered_df = files_df.select("*", records.alias("record_no", "record_text")).drop(
        "content"
    )
    return numbered_df.filter("record_no > 0").withColumn(
        "record_no", col("record_no").cast("long")
    )


def scan_records(spark: SparkSession, directory: str, line_end: str) -> DataFrame:
    """Read raw UTF-8 files of any size into records like ``split_records``, adding ``path``.

    The blocks of a file are read in parallel, and record numbers are offset by the record count of
    the preceding blocks. Every ``line_end`` terminates a record, even inside quotes, so in a CRLF
    file a quoted field may contain LF but not CRLF.
    """
    text_df = spark.read.text(
        escape_glob(directory), lineSep=line_end, recursiveFileLookup=True
    )
    lines_df = text_df.filter("value <> ''").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value AS record_text",
    )
    lines_df = save(lines_df)
    blocks_df = lines_df.groupBy("path", "block").agg(
        count("*").alias("n"), F.max("line").alias("end")
    )
    running_count = F.sum("n").over(Window.partitionBy("path").orderBy("block"))
    offsets_df = blocks_df.select(
        "path", "block", (running_count - 1 - col("end")).alias("shift")
    )
    joined_df = lookup_join(lines_df, offsets_df, ["path", "block"], "inner")
    records_df = joined_df.selectExpr(
        "path", "line + shift AS record_no", "record_text"
    )
    return records_df.filter("record_no > 0")


def scan_csv_positional(
    files_df: DataFrame,
    csv_format: CsvFormat,
    kind_column: str,
    layouts: Mapping[str, Sequence[str | None]],
) -> DataFrame:
    """Parse CSV files, mapping fields to columns by position and ignoring the header.

    The value of ``kind_column`` selects each file's layout, which lists the target column for each
    field, or None to drop the field.
    """
    columns = list(
        dict.fromkeys(name for layout in layouts.values() for name in layout if name)
    )

    def lookup_by_kind(values: Mapping[str, object]) -> Column:
        return coalesce(
            *[when(col(kind_column) == kind, lit(v)) for kind, v in values.items()]
        )

    positions = {
        kind: [layout.index(name) if name in layout else -1 for name in columns]
        for kind, layout in layouts.items()
    }
    field_counts = {kind: len(layout) for kind, layout in layouts.items()}
    return _parse_fields(
        files_df,
        csv_format,
        columns,
        lookup_by_kind(positions),
        lookup_by_kind(field_counts),
    )


def scan_csv_by_header(
    files_df: DataFrame, csv_format: CsvFormat, headers: Mapping[str, str | None]
) -> DataFrame:
    """Parse CSV fields by trimmed header name, in any order. Skip files missing a required header."""
    required = {header: name for header, name in headers.items() if name}
    with_header_df = compute_once(
        files_df, {"_header": csv_format.header(csv_format.decode(col("content")))}
    )
    header = col("_header")
    valid_df = with_header_df.filter(
        size(array_except(lit(list(required)), header)) == 0
    )
    positions = array(*[array_position(header, name) - 1 for name in required])
    return _parse_fields(
        valid_df, csv_format, list(required.values()), positions, size(header)
    ).drop("_header")


def find_files_missing_headers(
    files_df: DataFrame, csv_format: CsvFormat, headers: Mapping[str, str | None]
) -> DataFrame:
    """Return the files that ``scan_csv_by_header`` skips, listing missing headers in ``reason``."""
    required = lit([header for header, name in headers.items() if name])
    missing = array_except(
        required, csv_format.header(csv_format.decode(col("content")))
    )
    checked_df = compute_once(
        files_df, {REASON_COLUMN: array_join(missing, ", ")}
    ).drop("content")
    reason = concat(lit("missing headers: "), REASON_COLUMN)
    return checked_df.filter(col(REASON_COLUMN) != "").withColumn(REASON_COLUMN, reason)


def _repartition_records(files_df: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Split files into records and repartition them to avoid skew from large files."""
    if "content" not in files_df.columns:
        return files_df
    spark = files_df.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if has_few_splits(files_df)
        else get_parallelism(spark)
    )
    return split_records(files_df, csv_format).repartition(
        num_partitions, "record_no", "record_text"
    )


def _parse_fields(
    files_df: DataFrame,
    csv_format: CsvFormat,
    columns: Sequence[str],
    positions: Column,
    field_count: Column,
) -> DataFrame:
    with_layout_df = files_df.withColumns(
        {"_positions": positions, "_width": field_count}
    )
    records_df = _repartition_records(with_layout_df, csv_format)
    parsed_df = compute_once(
        records_df, {"_fields": csv_format.fields(col("record_text"))}
    )
    well_formed = "size(_fields) = _width"
    values = expr(
        "transform(_positions, position -> nullif(get(_fields, int(position)), ''))"
    )
    return parsed_df.withColumn("_values", when(expr(well_formed), values)).selectExpr(
        *files_df.drop("content", "record_no", "record_text").columns,
        "record_no",
        *[f"get(_values, {i}) AS {name}" for i, name in enumerate(columns)],
        f"if({well_formed}, null, record_text) AS record_text",
        f"if({well_formed}, null, concat(size(_fields), ' fields, not ', _width)) AS {REASON_COLUMN}",
    )
