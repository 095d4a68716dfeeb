"""Lookups that link buildings to cadastral areas and their responsible offices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from parcelspark.functions.text import (
    czech_key,
    format_office_address,
    strip_last_suffix,
)
from parcelspark.operators.joins import lookup_join
from parcelspark.operators.sizing import Sized, measure

NAME = "name_key"
DISTRICT_KEY_COL = "district_key"


def active_rows(df: DataFrame, end_column: str = "valid_to") -> DataFrame:
    """Return rows with a null end date. Rows with a future end date count as inactive."""
    return df.filter(col(end_column).isNull())


def distinct_keys(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).dropna().distinct()


class AreaRegistry:
    """Cadastral area reference data, prepared for lookups by name and district.

    Names are compared using Czech collation, or character by character if ``exact`` is set. The
    registry's size is measured once and reused as an upper bound for every derived lookup table.
    """

    def __init__(self, areas: DataFrame, exact: bool = False):
        self._exact = exact
        columns = ["area_code", "area_name", "district", "valid_to", "office_code"]
        join_keys = {
            NAME: self.key(col("area_name")),
            DISTRICT_KEY_COL: self.key(col("district")),
        }
        self.areas = measure(areas.select(*columns)).narrowed(
            lambda df: df.withColumns(join_keys).drop("district")
        )
        self.active = self.areas.narrowed(active_rows)

    def key(self, name: Column) -> Column:
        """Return the join key for a name, normalized unless matching is exact."""
        return name if self._exact else czech_key(name)

    def mark_known_key(
        self, rows: DataFrame, column: str = "area_key", among: Column | str = "true"
    ) -> DataFrame:
        """Add a ``known`` flag for whether ``column`` matches any active or inactive area's name.

        ``among`` is a predicate that prefilters the areas when the caller knows which can match.
        """
        names = self.areas.narrowed(lambda df: distinct_keys(df.filter(among), NAME))
        known_names = names.narrowed(lambda df: df.withColumn("known", lit(True)))
        joined_df = lookup_join(
            rows.withColumn(NAME, self.key(col(column))), known_names, [NAME]
        )
        return joined_df.select(*rows.columns, col("known").isNotNull().alias("known"))

    def resolve_area_key(self, rows: DataFrame) -> DataFrame:
        """Derive ``area_key`` from ``area_text``, formatted as ``area - part of town``.

        The last suffix is always stripped. The part of town may itself contain a hyphen, so a
        second suffix is stripped if the first result is not a known area name.
        """
        stripped_df = rows.withColumn("area_key", strip_last_suffix(col("area_text")))
        key = col("area_key")
        # Most keys have no remaining hyphen and need no lookup.
        candidates_df = stripped_df.withColumn(
            "_doubtful", when(key.contains("-"), key)
        )
        flagged_df = self.mark_known_key(
            candidates_df, "_doubtful", among=col("area_name").contains("-")
        )
        resolved_key = when(col("known"), key).otherwise(strip_last_suffix(key))
        return flagged_df.withColumn("area_key", resolved_key).drop(
            "known", "_doubtful"
        )

    def fill_area_key(self, rows: DataFrame) -> DataFrame:
        """Derive ``area_key`` where it is missing, such as in newly ingested rows."""
        if "area_key" not in rows.columns:
            return self.resolve_area_key(rows)
        unresolved_text = when(col("_key").isNull(), col("_text"))
        renamed_df = rows.withColumnsRenamed({"area_key": "_key", "area_text": "_text"})
        resolved_df = self.resolve_area_key(
            renamed_df.withColumn("area_text", unresolved_text)
        )
        restored_cols = {
            "area_key": coalesce("_key", "area_key"),
            "area_text": col("_text"),
        }
        return resolved_df.withColumns(restored_cols).select(*rows.columns)

    def with_area_key(self, rows: DataFrame) -> DataFrame:
        """Derive ``area_key`` unless the column already exists."""
        return rows if "area_key" in rows.columns else self.resolve_area_key(rows)

    def totals_by_area(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Aggregate by dataset, district and area spelling, including ``area_key`` in the result.

        Linking the few aggregated rows is much cheaper than linking every building.
        """
        area_col = "area_key" if "area_key" in rows.columns else "area_text"
        grouped = rows.groupBy("dataset", "district", area_col)
        return self.with_area_key(
            grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])
        )

    def attach(self, rows: DataFrame, lookup: Sized, how: str = "left") -> DataFrame:
        """Join a lookup table derived from this registry to rows that have an ``area_key``.

        Joins on the name, and also on the district if the lookup table has a district key.
        """
        join_keys = {NAME: self.key(col("area_key"))}
        if DISTRICT_KEY_COL in lookup.frame.columns:
            join_keys[DISTRICT_KEY_COL] = self.key(col("district"))
        return lookup_join(
            rows.withColumns(join_keys), lookup, list(join_keys), how
        ).drop(*join_keys)

    def lookup_area(self, rows: DataFrame, match: str = "strict") -> DataFrame:
        """Left join the area code, area name and office code, with one row per matching area.

        ``strict`` matches active areas by name and district. ``name`` matches any area by name
        alone. Unmatched rows get nulls.
        """
        if match not in ("strict", "name"):
            raise ValueError(f"match must be 'strict' or 'name', not {match!r}")
        areas, join_keys = (
            (self.active, [NAME, DISTRICT_KEY_COL])
            if match == "strict"
            else (self.areas, [NAME])
        )
        lookup_cols = ["area_code", "area_name", "office_code"]
        return self.attach(
            rows, areas.narrowed(lambda df: df.select(*join_keys, *lookup_cols))
        )

    def responsible_offices(self) -> Sized:
        """Return the distinct office codes of active areas for each name and district."""
        return self.active.narrowed(
            lambda df: df.select(NAME, DISTRICT_KEY_COL, "office_code").distinct()
        )


def lookup_office(rows: DataFrame, offices: DataFrame) -> DataFrame:
    """Join office contact details on ``office_code``, including those of closed offices.

    Unmatched rows get a null office code and an empty address.
    """
    contacts_df = offices.select(
        col("office_code").alias("_office"),
        "office_code",
        col("name").alias("office_name"),
        col("phone").alias("office_phone"),
        col("email").alias("office_email"),
        format_office_address("street", "house_no", "postcode", "town").alias(
            "office_address"
        ),
    )
    renamed_df = rows.withColumnRenamed("office_code", "_office")
    joined_df = lookup_join(renamed_df, measure(contacts_df), ["_office"]).drop(
        "_office"
    )
    return joined_df.fillna({"office_address": ""})
