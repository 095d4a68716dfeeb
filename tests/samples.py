"""Small input tables covering edge cases. All names, addresses and malformed text are synthetic."""

import csv
import io
import json
import unicodedata
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random
from xml.sax.saxutils import escape

from parcelspark.schemas import AMENITY, DATASET_HEADERS, DATASETS, REGISTRY_HEADERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

_AREAS = [
    ("Lhota", "Sever", None, 1),
    ("LHOTA ", "sever", None, 2),
    ("Lhota", "Sever", None, 2),
    ("Lhota", "Jih", date(2010, 1, 1), 3),
    ("Říčky", "Sever", None, 4),
    ("Ricky", "Jih", None, 99),
    ("Dolní-Ves", "Jih", None, 5),
    ("Ořemín", None, None, 6),
    ("Mělno", "Jih", date(2999, 1, 1), 98),
    ("Oa", "Jih", None, 8),
]
# Offices 5 to 7 form a cycle that 8 leads into; 9 is its own parent and 10 has a missing parent.
_OFFICE_PARENTS = {1: None, 2: 1, 3: 2, 4: 3, 5: 6, 6: 7, 7: 5, 8: 5, 9: 9, 10: 77}

_ATTRIBUTE_VALUES = {
    "building_use": [None, None, "škola", "ŠKOLA ", "skola", "lékárna", "lekarna", ""],
    "region": [None, "Brelavský", "žabrunsky ", "Zabrunský", "Město Velmora"],
    "district": [None, "Sever", "Sever", "SEVER ", "Jih", "Velmora 2"],
    "borough": [None, "Ořemín", "Oremin"],
    "area_text": [
        *(
            None,
            "",
            "-",
            "-Lhota",
            "Lhota",
            "lhota - Ves",
            "Lhota - Ves V-Dol",
            "Lhota - A-B-C",
        ),
        *(
            "Lhota – Ves",
            "Lhotta",
            "ŘÍČKY",
            unicodedata.normalize("NFD", "Říčky - Ves"),
            "Ricky",
        ),
        *(
            "Dolní-Ves",
            "dolni-ves - X",
            "Ořemín",
            "Melno",
            "Oa",
            "O",
            "Lhota🏠",
            " Lhota - a\nb",
        ),
        *("Hlota", "Říčkyně"),
    ],
    "street": [
        *(
            None,
            None,
            None,
            "",
            "U",
            "Dlouhá 12",
            " DLOUHÁ 12 ",
            "Dlouha 12",
            "ul. Dlouhá 12",
        ),
        *("Krátká 7/1", 'Na "Rohu"; 3', "Zadní\\ 4\nvchod B", "Domečková 🏠 5"),
    ],
    "town": [None, "Lhota", "Lhota", "Lhota", " lhota", "Ves"],
    "postcode": [None, "01234", "56789"],
    "has_units": [None, "ano", "ne"],
    "ownership": [None, "Státní"],
    "building_type": [None, "hala", "věž"],
    "protection": [None, "", " pásmo "],
}
_EDGE_CASE_POSITIONS = [
    *((None, None), (None, None), (None, None), ("50", None), (None, "14"), ("0", "0")),
    *(
        ("90", "10"),
        ("90", "-170"),
        ("89.99", "20"),
        ("-0.00005", "-0.00005"),
        ("14", "50"),
    ),
    *(("200.5", "14"), ("200.51", "14.01"), ("-999.9999999", "999.9999999")),
]


def csv_bytes(
    records: Sequence, encoding: str = "utf-8", line_end: str = "\r\n"
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", lineterminator=line_end).writerows(records)
    return buffer.getvalue().encode(encoding)


def workbook_bytes(
    sheets: Mapping[str, str], shared_strings: str | None = None
) -> bytes:
    """Build an XLSX workbook from each sheet's row XML and optional shared string XML."""
    numbered_sheets = list(enumerate(sheets, start=1))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{n}"/>' for n, name in numbered_sheets
    )
    relationships = [
        (f"s{n}", "worksheet", f"worksheets/part{n}.xml") for n, _ in numbered_sheets
    ]
    parts = {
        f"worksheets/part{n}.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheets[name]}'
        "</sheetData></worksheet>"
        for n, name in numbered_sheets
    }
    if shared_strings:
        relationships.append(("t", "sharedStrings", "/xl/strings.xml"))
        parts["strings.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>'
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def sheet_xml(records: Sequence[Sequence]) -> str:
    """Serialize records as worksheet row XML with inline string cells."""

    def format_cell(value) -> str:
        return f'<c t="inlineStr"><is><t>{escape(value or "")}</t></is></c>'

    return "".join(
        f"<row>{''.join(map(format_cell, record))}</row>" for record in records
    )


def registry_bytes(
    registry: str, entries: Sequence[Mapping], headers: Sequence[str] = ()
) -> bytes:
    """Build a registry CSV with space-padded headers. `headers` overrides the default columns."""
    header_to_column = REGISTRY_HEADERS[registry]
    headers = list(headers or header_to_column)

    def format_value(value) -> object:
        return (
            f"{value.day}.{value.month}.{value.year}"
            if isinstance(value, date)
            else value
        )

    records = [
        [format_value(entry.get(header_to_column[header])) for header in headers]
        for entry in entries
    ]
    return csv_bytes([[f"{header}  " for header in headers], *records], "cp1250", "\n")


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables. In most, about a third of the rows share a key or a position."""
    rng = Random(seed)
    buildings = [
        _make_building(rng, n, dataset) for dataset in DATASETS for n in range(-2, 148)
    ]
    offices, areas = _make_offices(rng), _make_areas()
    return {
        "buildings": buildings,
        "offices": offices,
        "areas": areas,
        **{f"{dataset}_feed": _feed(rng, dataset, buildings) for dataset in DATASETS},
        "csv_files": _make_building_files(rng, "csv"),
        "workbook_files": _make_building_files(rng, "xlsx"),
        "registry_files": _make_registry_files(offices, areas),
        "places": [_make_place(rng, n) for n in range(150)],
        "geocode_responses": _make_geocode_responses(rng, buildings),
    }


def _random_position(rng: Random) -> dict:
    if rng.random() < 0.2:
        lat, lon = (
            value and Decimal(value) for value in rng.choice(_EDGE_CASE_POSITIONS)
        )
        return {"lat": lat, "lon": lon}
    max_offset = rng.choice([0, 0, 3, 90, 90, 900, 6000, 6000])
    dlat, dlon = (Decimal(rng.randint(-max_offset, max_offset)) / 10_000 for _ in "NE")
    return {"lat": 50 + dlat, "lon": 14 + dlon}


def _random_timestamp(rng: Random) -> datetime:
    return _START_TIME + timedelta(hours=6 * rng.randrange(30))


def _random_attributes(rng: Random) -> dict:
    return {name: rng.choice(values) for name, values in _ATTRIBUTE_VALUES.items()}


def _random_gps_text(rng: Random) -> str | None:
    gps_text = "N {lat} E {lon}".format(**_random_position(rng))
    return rng.choice(
        [gps_text] * 6
        + [None, "n 50 e 14", "N 50,1 E 14", "N 1000 E 1", gps_text + " x"]
    )


def _make_building(rng: Random, building_id: int, dataset: str) -> dict:
    is_amenity = dataset == AMENITY
    is_geocoded = rng.random() < 0.3
    return {
        "id": building_id,
        "dataset": dataset,
        "subject_id": (
            None if is_amenity else rng.choice([None, 7, 7, 2**40 + building_id])
        ),
        **_random_attributes(rng),
        "gps_text": _random_gps_text(rng),
        **_random_position(rng),
        "completed_on": (
            rng.choice([None, date(1850 + building_id, 3, 7)]) if is_amenity else None
        ),
        "geocode_match": "poi" if is_geocoded else None,
        "geocode_address": "Dlouhá 12, Lhota" if is_geocoded else None,
        "geocode_method": rng.choice(["forward", "reverse"]) if is_geocoded else None,
        "amenity_count": rng.choice([None, None, 0, 3]),
        "created_at": datetime(2023, 3, 26, 2, 30, 59),
        "updated_at": datetime(2024, 3, 7, 21, 5, 59),
    }


def _make_offices(rng: Random) -> list[dict]:
    address_parts = {
        "street": "Úřední",
        "house_no": "1",
        "postcode": "00100",
        "town": "Lhota",
    }
    return [
        {
            "office_code": code,
            "parent_code": parent,
            "office_type": 2,
            "abbrev": "NaN",
            "phone": "NA",
            "name": f'Úřad "Žďár"; {code}',
            "email": f"office{code}@example.org",
            "valid_from": date(1994, 3, 1),
            "valid_to": date(2020, 1, 1) if code == 4 else None,
            **{
                name: rng.choice([None, "", value, value])
                for name, value in address_parts.items()
            },
        }
        for code, parent in _OFFICE_PARENTS.items()
    ]


def _make_areas() -> list[dict]:
    columns = ("area_name", "district", "valid_to", "office_code")
    return [
        {
            "area_code": 100 + n,
            "valid_from": date(2001, 12, 31),
            **dict(zip(columns, area)),
        }
        for n, area in enumerate(_AREAS)
    ]


def _make_registry_files(offices: list[dict], areas: list[dict]) -> list[dict]:
    new_offices = [
        *offices[1:],
        {**offices[2], "name": " Nový "},
        {**offices[3], "office_type": 300},
    ]
    new_areas = [
        *areas[1:],
        {**areas[4], "office_code": "+010.0"},
        {**areas[5], "valid_from": "31.2.2020", "office_code": 1},
        {**areas[6], "area_name": "x" * 101},
        {**areas[6], "area_code": 200, "area_name": "Lhota - Ves V"},
    ]
    files = [
        ("areas", registry_bytes("areas", areas, list(REGISTRY_HEADERS["areas"])[1:])),
        ("areas", registry_bytes("areas", areas, sorted(REGISTRY_HEADERS["areas"]))),
        ("offices", registry_bytes("offices", new_offices) + b"\n1;too;short"),
        ("areas", registry_bytes("areas", new_areas)),
    ]
    return [
        {
            "file_id": n,
            "registry": registry,
            "file_name": f"{registry}{n}.csv",
            "content": content,
        }
        for n, (registry, content) in enumerate(files)
    ]


def _make_source_row(rng: Random) -> dict:
    building_id = str(rng.randrange(100, 180))
    row = {
        "id": rng.choice(
            [building_id] * 5 + ["12", "0012", "+12.0", "12", None, "1.5", "9" * 20]
        ),
        "subject_id": rng.choice([None, "7", "x"]),
        **_random_attributes(rng),
        "gps_text": _random_gps_text(rng),
        "completed_on": rng.choice(
            [None, "1.3.1994", "01.03.1994", "31.02.2020", "1994-03-01"]
        ),
    }
    dirty_column = rng.choice(list(row))
    row[dirty_column] = rng.choice(
        [f"\t{row[dirty_column] or ''}\xa0", "NaN", " NaT", "🏠" * 10, "x" * 70]
    )
    return row


def _feed(rng: Random, dataset: str, buildings: list[dict]) -> list[dict]:
    def random_export_time() -> datetime | None:
        return None if rng.random() < 0.05 else _random_timestamp(rng)

    records = [
        {"exported_at": random_export_time(), **_make_source_row(rng)}
        for _ in range(130)
    ]
    records += rng.sample(records, 15)
    records += [
        {**row, "exported_at": random_export_time()} for row in rng.sample(records, 15)
    ]
    existing_buildings = [row for row in buildings if row["dataset"] == dataset][20:30]
    records += [
        {
            "id": str(row["id"]),
            **{name: row[name] for name in (*_ATTRIBUTE_VALUES, "gps_text")},
        }
        for row in existing_buildings
    ]
    return [{"row_id": n, **row} for n, row in enumerate(records)]


def _make_building_files(rng: Random, extension: str) -> list[dict]:
    files = []
    for n, row_count in enumerate([60, 40, 0, 12, 3]):
        dataset = DATASETS[n % 2]
        headers = DATASET_HEADERS[dataset]
        source_rows = [_make_source_row(rng) for _ in range(row_count)]
        records = [
            list(headers),
            *[[row[name] for name in headers.values()] for row in source_rows],
        ]
        if extension == "csv":
            malformed_records = [[], ["1", "short"], ["2"] * 16] if n == 3 else []
            content = csv_bytes(
                records + malformed_records, "utf-8-sig" if n % 2 else "utf-8"
            )
        else:
            content = workbook_bytes({"BUDOVY": sheet_xml(records)})[
                : 200 if n == 4 else None
            ]
        name = f"{dataset}{n}.{extension}"
        files.append(
            {"file_id": n, "dataset": dataset, "file_name": name, "content": content}
        )
    return files


def _make_place(rng: Random, index: int) -> dict:
    streets = [
        None,
        "Dlouhá 12",
        "dlouhá 12 ",
        "Dlouhá 121",
        "Krátká 7",
        "Domečková 🏠 6",
    ]
    return {
        "place_id": 1000 - index,
        "place_type": rng.choice([None, "poi", "poi", "regional.address"]),
        "street": rng.choice(streets),
        **{name: rng.choice(_ATTRIBUTE_VALUES[name]) for name in ("town", "postcode")},
        **_random_position(rng),
    }


def _random_response_body(rng: Random) -> str | None:
    def make_item() -> dict:
        position = {
            name: value and float(value)
            for name, value in _random_position(rng).items()
        }
        fields = {
            "name": rng.choice(_ATTRIBUTE_VALUES["street"]),
            "location": rng.choice(_ATTRIBUTE_VALUES["town"]),
            "zip": rng.choice(_ATTRIBUTE_VALUES["postcode"]),
            "type": rng.choice([None, "poi", "regional.address"]),
            "position": rng.choice([position] * 5 + [None, {"lat": 1000, "lon": 1}]),
        }
        return {
            name: value for name, value in fields.items() if value or rng.random() < 0.5
        }

    valid_body = json.dumps(
        {"items": [make_item() for _ in range(rng.randint(1, 3))]}, default=float
    )
    no_match_bodies = [
        valid_body[:-1],
        valid_body + "x",
        '{"items": []}',
        "{}",
        "<html>",
        None,
    ]
    return rng.choice([valid_body] * 12 + no_match_bodies)


def _make_geocode_responses(rng: Random, buildings: list[dict]) -> list[dict]:
    responses = []
    for response_id in range(300):
        building = rng.choice(buildings)
        address_parts = [building[name] for name in ("street", "town", "postcode")]
        query_text = ", ".join(part for part in address_parts if part is not None)
        request = rng.choice(
            [
                {"direction": "forward", "query_text": query_text},
                {
                    "direction": "forward",
                    "query_text": rng.choice([query_text, "Lhota"]),
                },
                {
                    "direction": "reverse",
                    "lat": building["lat"],
                    "lon": building["lon"],
                },
            ]
        )
        responses.append(
            {
                "response_id": response_id,
                "requested_at": _random_timestamp(rng),
                "http_status": rng.choice([200] * 8 + [399, 400, None]),
                "body": _random_response_body(rng),
                **request,
            }
        )
    return responses + rng.sample(responses, 20)
