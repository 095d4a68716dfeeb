"""Tests for reading CSV files and workbooks. All malformed content here is synthetic."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from parcelspark.plans.deliveries import BUILDING_CSV, parse_csv_records
from parcelspark.sources import delimited
from parcelspark.sources.inputs import InputTables
from parcelspark.sources.workbooks import scan_workbooks
from tests.samples import csv_bytes, sheet_xml, workbook_bytes
from tests.support import configured, frame, recorded_plans, rows, find_file_scans

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def make_files_df(spark, *contents: bytes):
    files = [(n, "kind", f"file {n}", content) for n, content in enumerate(contents)]
    return frame(
        spark, "file_id long, dataset string, file_name string, content binary", files
    )


def scan(spark, *contents: bytes, csv=BUILDING_CSV):
    layouts = {"kind": ["a", None, "c"]}
    return delimited.scan_csv_positional(
        make_files_df(spark, *contents), csv, "dataset", layouts
    )


_RECORDS = st.lists(st.tuples(*[st.text('až;"\\\n ', max_size=4)] * 3), max_size=5)


@pytest.mark.parametrize("csv", [BUILDING_CSV])
@settings(max_examples=5, deadline=None, database=None)
@given(files=st.lists(_RECORDS, min_size=20, max_size=30))
def test_csv_round_trip(spark, csv, files):
    contents = [
        csv_bytes(["ABC", *records], csv.encoding, csv.line_end) for records in files
    ]
    assert rows(
        scan(spark, *contents, csv=csv).select("file_id", "record_no", "a", "c")
    ) == [
        (file_id, record_no, a or None, c or None)
        for file_id, records in enumerate(files)
        for record_no, (a, _, c) in enumerate(records, start=1)
    ]


def test_empty_lines_are_skipped_and_malformed_records_keep_raw_text(spark):
    content = b'\xef\xbb\xbf"h\n";h;h\r\n\r\n1;2\r\n5" pipe;;x\ny\r\n \r\n\r\n"open;;""\r\n1;2;3;4'
    records_df = scan(spark, content, b"", b"h;h;h", b"\r\n").drop(
        "file_id", "dataset", "file_name"
    )
    assert rows(records_df) == [
        (1, None, None, "1;2", "2 fields, not 3"),
        (2, '5" pipe', "x\ny", None, None),
        (3, None, None, " ", "1 fields, not 3"),
        (4, '"open', None, None, None),
        (5, None, None, "1;2;3;4", "4 fields, not 3"),
    ]


def test_long_field_is_not_truncated(spark):
    value = 'a"b;\n' * 100_000
    records_df = scan(spark, csv_bytes(["ABC", [value, "", "end"]]))
    assert rows(records_df.select("a", "c")) == [(value, "end")]


def test_skewed_file_sizes_produce_balanced_partitions(spark):
    large_file = csv_bytes(["ABC", *[[n, "", ""] for n in range(1, 1001)]])
    records_df = scan(spark, large_file, *[csv_bytes(["ABC", "1bc"])] * 20)
    assert records_df.filter("a = record_no").count() == 1020
    partition_counts_df = records_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 300


def test_multi_split_input_is_scanned_once(spark, odd_dir):
    with configured(spark, {MAX_PARTITION_BYTES_KEY: 500}), recorded_plans(
        spark
    ) as plans:
        parse_csv_records(InputTables(spark, odd_dir).csv_files).collect()
    assert len(find_file_scans(plans, "/csv_files.parquet")) == 1


def test_large_raw_file_is_split_across_tasks_and_matches_whole_file_read(
    spark, tmp_path
):
    records = [
        [n, f'quoted\n"{n}";\n', *"ž" * (13 - (n % 50 == 0))] for n in range(2000)
    ]
    content = b"\xef\xbb\xbf" + csv_bytes(records).replace(b"\r\n7", b"\r\n\r\n7")
    path = tmp_path / "csv_files" / "amenity" / "a ž+%20.csv"
    path.parent.mkdir(parents=True)
    path.write_bytes(content)
    with configured(spark, {MAX_PARTITION_BYTES_KEY: 4099}), recorded_plans(
        spark
    ) as plans:
        records_df = parse_csv_records(
            InputTables(spark, str(tmp_path)).csv_files
        ).drop("file_id")
        assert records_df.select(spark_partition_id()).distinct().count() > 3
    assert "content#" not in "".join(plans)
    file_row = "amenity", path.name, content
    whole_file_df = frame(
        spark, "dataset string, file_name string, content binary", [file_row]
    )
    assert rows(records_df) == rows(parse_csv_records(whole_file_df))


def test_workbook_cell_positions_are_preserved(spark):
    shared_strings = (
        '<si><t xml:space="preserve"> B </t></si>'
        "<si><r><t>Ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh></si>"
        "<si><t/></si>"
    )
    sheet = """
        <row r="1">
            <c r="A1" t="s"><v>0</v></c><c r="C1" t="inlineStr"><is><t>B</t></is></c>
            <c r="D1" t="inlineStr"><is><t>Other</t></is></c>
            <c r="AB1" t="inlineStr"><is><t>A</t></is></c>
        </row>
        <row r="2"><c r="A2" t="s"><v>1</v></c><c r="AB2"><v>60000000001</v></c></row>
        <row r="3"><c r="A3" t="s"><v>2</v></c><c r="AB3"/></row>
        <row r="7"><c r="C7"><v>1</v></c><c r="D7"><v>2</v></c></row>
        <row><c t="inlineStr"><is><r><t>NaN_x000D_</t></r><r><t> </t></r></is></c></row>
    """
    content = workbook_bytes(
        {"Summary": sheet_xml([["A"], ["wrong"]]), "DATA": sheet}, shared_strings
    )
    headers_by_dataset = {"kind": ["A", "B", "Absent"], "another kind": ["Other"]}
    sheet_df = scan_workbooks(make_files_df(spark, content), "DATA", headers_by_dataset)
    assert rows(sheet_df.select("sheet_row", "A", "B", "Absent", "Other")) == [
        (2, "60000000001", "Rich", None, None),
        (7, None, None, None, None),
        (8, None, "NaN\r ", None, None),
    ]


def test_unreadable_workbook_yields_only_an_error_row(spark):
    valid_xml = sheet_xml([["A"], *[["x"]] * 12_000])
    contents = [
        workbook_bytes({"DATA": valid_xml}),
        workbook_bytes({"DATA": valid_xml})[:-30],
        workbook_bytes({"OTHER": valid_xml}),
        workbook_bytes({"DATA": valid_xml + "<row>"}),
        workbook_bytes({"DATA": valid_xml + '<row><c t="s"><v>5</v></c></row>'}),
        b"",
    ]
    sheet_df = scan_workbooks(make_files_df(spark, *contents), "DATA", {"kind": ["A"]})
    grouped = sheet_df.selectExpr("file_id", "reason IS NULL AS read").groupBy(
        "file_id", "read"
    )
    assert rows(grouped.count()) == [
        (0, True, 12_000),
        *[(n, False, 1) for n in range(1, 6)],
    ]


def test_raw_file_ids_follow_delivery_order(spark, tmp_path):
    deliveries = [("apartment", "z", 100), ("amenity", "a", 200), ("amenity", "b", 200)]
    for dataset, name, mtime in deliveries:
        path = tmp_path / "workbook_files" / dataset / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(name)
        os.utime(path, (mtime, mtime))
    files_df = InputTables(spark, str(tmp_path)).workbook_files
    expected = [(dataset, name, name.encode()) for dataset, name, _ in deliveries]
    assert [row[1:] for row in rows(files_df)] == expected
    assert files_df.select("file_id").distinct().count() == 3
