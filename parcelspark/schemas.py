"""Table schemas for the building register and the column layouts of its source files."""

from dataclasses import dataclass, replace

AMENITY = "amenity"
HOUSE = "apartment"
DATASETS = (AMENITY, HOUSE)

FORWARD = "forward"
REVERSE = "reverse"

COORDINATE_TYPE = "decimal(10,7)"


@dataclass(frozen=True)
class Field:
    """A column definition with its validation constraints. Widths are in Unicode code points."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = False
    allowed: tuple[str, ...] = ()
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """A table definition: name, primary key, fields and partition columns."""

    name: str
    key: list[str]
    fields: list[Field]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


OFFICES = Table(
    "offices",
    ["office_code"],
    [
        Field("office_code", "bigint", required=True),
        Field("abbrev", width=20),
        Field("office_type", "tinyint", required=True),
        Field("name", width=200, required=True),
        Field("short_name", width=100),
        Field("parent_code", "bigint"),
        Field("valid_from", "date", required=True),
        Field("valid_to", "date"),
        Field("company_id", width=20),
        Field("phone", width=50),
        Field("fax", width=50),
        Field("email", width=100),
        Field("town", width=100),
        Field("borough", width=100),
        Field("town_part", width=100),
        Field("house_no", width=20),
        Field("street", width=100),
        Field("street_no", width=20),
        Field("postcode", width=10),
    ],
)

AREAS = Table(
    "areas",
    ["area_code"],
    [
        Field("area_code", "bigint", required=True),
        Field("area_name", width=100, required=True),
        Field("region_code", "bigint"),
        Field("region", width=100),
        Field("district_code", "bigint"),
        Field("district", width=100),
        Field("town_code", "bigint"),
        Field("town", width=100),
        Field("valid_from", "date", required=True),
        Field("valid_to", "date"),
        Field("office_code", "bigint", required=True),
        Field("office_name", width=200),
    ],
)

# The two source systems assign building IDs independently, so the ID alone is not unique.
BUILDING_KEY = ["id", "dataset"]

BUILDINGS = Table(
    "buildings",
    BUILDING_KEY,
    [
        Field("id", "bigint", required=True),
        Field("dataset", required=True, allowed=DATASETS),
        Field("subject_id", "bigint"),
        Field("building_use", width=100),
        Field("region", width=100),
        Field("district", width=100),
        Field("borough", width=100),
        Field("area_text", width=100),
        Field("street", width=150),
        Field("town", width=150),
        Field("postcode", width=10),
        Field("gps_text", width=60),
        Field("lat", COORDINATE_TYPE, bounds=(-90, 90)),
        Field("lon", COORDINATE_TYPE, bounds=(-180, 180)),
        Field("has_units", width=10),
        Field("ownership", width=50),
        Field("building_type", width=100),
        Field("protection", width=200),
        Field("completed_on", "date"),
        Field("geocode_match", width=50),
        Field("geocode_address", width=300),
        Field("geocode_method", width=10, allowed=(FORWARD, REVERSE)),
        Field("amenity_count", "bigint"),
        Field("created_at", "timestamp_ntz", required=True),
        Field("updated_at", "timestamp_ntz", required=True),
    ],
    partition_by=("dataset",),
)

# The buildings table as stored in the warehouse, which always includes the join key for areas.
BUILDINGS_WITH_AREA_KEY = replace(
    BUILDINGS, fields=[*BUILDINGS.fields, Field("area_key", width=100)]
)

ADDRESS_COLUMNS = ["street", "town", "postcode"]
POSITION_COLUMNS = ["lat", "lon"]
GEOCODE_LABELS = ["geocode_match", "geocode_address", "geocode_method"]
AUDIT_COLUMNS = ["created_at", "updated_at"]

BUILDING_LINE_END = "\r\n"

# Header-to-column mapping for the building exports, in file order.
BUILDING_HEADERS = {
    "ID": "id",
    "ID Subjektu": "subject_id",
    "Využití budovy": "building_use",
    "Kraj": "region",
    "Okres": "district",
    "MČ": "borough",
    "Katastrální území": "area_text",
    "Ulice č.p./č.e.": "street",
    "Město": "town",
    "PSČ": "postcode",
    "GPS": "gps_text",
    "Vymezené byty": "has_units",
    "Vlastnictví": "ownership",
    "Typ budovy": "building_type",
    "Ochrana": "protection",
    "Datum dokončení RUIAN": "completed_on",
}
SOURCE_COLUMNS = list(BUILDING_HEADERS.values())
SOURCE_FIELDS = [field for field in BUILDINGS.fields if field.name in SOURCE_COLUMNS]
SOURCE_VALUE_COLUMNS = [
    column for column in SOURCE_COLUMNS if column not in BUILDING_KEY
]

# Each source system omits one of the source columns.
MISSING_COLUMN_BY_DATASET = {AMENITY: "subject_id", HOUSE: "completed_on"}
DATASET_HEADERS = {
    dataset: {
        header: column
        for header, column in BUILDING_HEADERS.items()
        if column != missing
    }
    for dataset, missing in MISSING_COLUMN_BY_DATASET.items()
}

# Header-to-column mappings for the two registry files, in file order. None marks a skipped field.
OFFICE_HEADERS = {
    "KOD": "office_code",
    "ZKRATKA": "abbrev",
    "TYP_PRAC": "office_type",
    "NAZEV": "name",
    "NAZEV_ZKRACENY": "short_name",
    "NADRIZ_PRAC": "parent_code",
    "PLATNOST_OD": "valid_from",
    "PLATNOST_DO": "valid_to",
    "ICO": "company_id",
    "TELEFON": "phone",
    "FAX": "fax",
    "EMAIL": "email",
    "TYP_ADRESY": None,
    "OKRES": None,
    "OBEC": "town",
    "MESTSKY_OBVOD": "borough",
    "CAST_OBCE": "town_part",
    "CISLO_DOMOVNI": "house_no",
    "NAZEV_ULICE": "street",
    "CISLO_ORIENTACNI": "street_no",
    "PSC": "postcode",
    "STAT": None,
    "KOD_PRO_VS": None,
}
AREA_HEADERS = {
    "KRAJ_KOD": "region_code",
    "KRAJ_NAZEV": "region",
    "OKRES_KOD": "district_code",
    "NUTS4": None,
    "OKRES_NAZEV": "district",
    "OBEC_KOD": "town_code",
    "OBEC_NAZEV": "town",
    "KU_KOD": "area_code",
    "KU_PRAC": None,
    "KU_NAZEV": "area_name",
    "MAPA": None,
    "CISELNA_RADA": None,
    "PLATNOST_OD": "valid_from",
    "PLATNOST_DO": "valid_to",
    "PRARES_KOD": "office_code",
    "PRARES_NAZEV": "office_name",
    "POZNAMKA": None,
}
REGISTRY_HEADERS = {OFFICES.name: OFFICE_HEADERS, AREAS.name: AREA_HEADERS}

FEEDS = {
    dataset: Table(
        f"{dataset}_feed",
        ["row_id"],
        [Field("row_id", "bigint"), Field("exported_at", "timestamp")]
        + [Field(column) for column in headers.values()],
    )
    for dataset, headers in DATASET_HEADERS.items()
}


def _file_table(name: str, kind_column: str) -> Table:
    fields = [Field("file_id", "bigint"), Field(kind_column), Field("file_name")]
    return Table(name, ["file_id"], [*fields, Field("content", "binary")])


CSV_FILES = _file_table("csv_files", "dataset")
WORKBOOK_FILES = _file_table("workbook_files", "dataset")
REGISTRY_FILES = _file_table("registry_files", "registry")

PLACES = Table(
    "places",
    ["place_id"],
    [
        Field("place_id", "bigint"),
        Field("place_type"),
        Field("street"),
        Field("town"),
        Field("postcode"),
        Field("lat", COORDINATE_TYPE),
        Field("lon", COORDINATE_TYPE),
    ],
)

GEOCODE_RESPONSES = Table(
    "geocode_responses",
    ["response_id"],
    [
        Field("response_id", "bigint"),
        Field("requested_at", "timestamp"),
        Field("direction"),
        Field("query_text"),
        Field("lat", COORDINATE_TYPE),
        Field("lon", COORDINATE_TYPE),
        Field("http_status", "int"),
        Field("body"),
    ],
)

ADDRESS_SEARCHES = Table(
    "address_searches",
    ["search_id"],
    [Field("search_id", "bigint"), Field("search_text")],
)

# The place type that geocoders and the gazetteer use for postal addresses.
ADDRESS_TYPE = "regional.address"
