"""Read spreadsheet workbooks from the binary ``content`` column of a DataFrame."""

import itertools
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from parcelspark.operators.sizing import ensure_parallelism
from parcelspark.operators.validation import REASON_COLUMN
from parcelspark.sources import xlsx

# Pickle the xlsx reader by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000
_FILE_COLUMNS = ["file_id", "dataset", "file_name"]


def scan_workbooks(
    files_df: DataFrame, sheet: str, headers: Mapping[str, Collection[str]]
) -> DataFrame:
    """Read one sheet from each workbook into string columns, with a ``sheet_row`` number.

    ``headers`` maps each dataset to the columns to read, matched against the trimmed names in
    row 1. Duplicate headers resolve to the first occurrence and missing headers yield null. An
    unreadable file yields a single row with a ``reason`` and no data. Files are read in parallel.
    """
    columns = list(
        dict.fromkeys(header for names in headers.values() for header in names)
    )

    def iter_records(
        content: bytes, header_names: Collection[str]
    ) -> Iterator[tuple[int, list]]:
        positions = {}
        for row_number, cells in xlsx.iter_sheet_rows(content, sheet):
            if row_number == 1:
                header_index = {
                    text.strip(): pos for pos, text in sorted(cells.items())[::-1]
                }
                positions = {
                    header: header_index.get(header) for header in header_names
                }
            else:
                yield row_number, [
                    cells.get(positions.get(header)) for header in columns
                ]

    def to_batch(
        metadata: pa.RecordBatch, rows: list[tuple], reason: str | None
    ) -> pa.RecordBatch:
        row_numbers, values = zip(*rows)
        return (
            metadata.take([0] * len(rows))
            .append_column("sheet_row", pa.array(row_numbers, pa.int64()))
            .append_column("cells", pa.array(values, pa.list_(pa.string())))
            .append_column(REASON_COLUMN, pa.array([reason] * len(rows), pa.string()))
        )

    def read_file(metadata: pa.RecordBatch, content: bytes) -> list[pa.RecordBatch]:
        # Buffer the whole sheet before emitting rows, since corruption may only surface at the end.
        rows = iter_records(content, headers.get(metadata["dataset"][0].as_py(), ()))
        batches = []
        try:
            while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
                batches.append(to_batch(metadata, chunk, None))
        except xlsx.READ_ERRORS as error:
            return [to_batch(metadata, [(None, None)], f"unreadable workbook: {error}")]
        return batches

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch["content"]):
                yield from read_file(
                    batch.select(_FILE_COLUMNS).slice(i, 1), content.as_py()
                )

    metadata_ddl = files_df.select(*_FILE_COLUMNS).schema.toDDL()
    schema = (
        f"{metadata_ddl}, sheet_row bigint, cells array<string>, {REASON_COLUMN} string"
    )
    rows_df = ensure_parallelism(files_df.select(*_FILE_COLUMNS, "content")).mapInArrow(
        read_files, schema
    )
    value_cols = [col("cells")[i].alias(name) for i, name in enumerate(columns)]
    return rows_df.select(*_FILE_COLUMNS, "sheet_row", *value_cols, REASON_COLUMN)
