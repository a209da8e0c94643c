"""Schemas of the nine titles tables and the transforms that build them from denormalized rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from normalform.execution import run_concurrently
from normalform.functions.text import is_present_and_nonempty
from normalform.operators.catalogs import build_bridge, build_catalog, explode_items
from normalform.operators.cleaning import fill_text, fill_integer
from normalform.operators.columns import require_columns
from normalform.operators.dedup import extract_entity, keep_first, keep_first_of_few
from normalform.schema import ColumnSpec, ForeignKey, TableSpec
from normalform.sources.csv_layouts import Field, Layout
from normalform.sources.tables import ROW_NO

LAYOUT = Layout(
    "titles",
    [
        Field("show_id", "show_id"),
        Field("type", "show_type"),
        Field("title", "title"),
        Field("director", "director"),
        Field("cast", "cast_list"),
        Field("country", "country"),
        Field("date_added", "date_added"),
        Field("release_year", "release_year", "bigint"),
        Field("rating", "rating"),
        Field("duration", "duration"),
        Field("listed_in", "listed_in"),
        Field("description", "description"),
    ],
)

_SHOW_ID = ColumnSpec("show_id", "VARCHAR(20)")
SHOWS = TableSpec(
    "shows",
    [
        _SHOW_ID,
        ColumnSpec("show_type", "VARCHAR(50)", sql_name="type"),
        ColumnSpec("title", "VARCHAR(500)"),
        ColumnSpec("date_added", "VARCHAR(100)"),
        ColumnSpec("release_year", "INT"),
        ColumnSpec("rating", "VARCHAR(50)"),
        ColumnSpec("duration", "VARCHAR(100)"),
        ColumnSpec("description", "TEXT"),
    ],
    primary_key=["show_id"],
)


class ListColumn(NamedTuple):
    """A multi-valued column and the catalog table it is normalized into.

    If `strict` is set, catalog names are NOT NULL and the bridge table has foreign keys.
    """

    column: str
    catalog: str
    id_column: str
    name_length: int
    strict: bool = True

    @property
    def bridge(self) -> str:
        return f"shows_{self.catalog}"

    @property
    def catalog_spec(self) -> TableSpec:
        name_spec = ColumnSpec(
            "name", f"VARCHAR({self.name_length})", required=self.strict
        )
        id_spec = ColumnSpec(self.id_column, "SERIAL")
        return TableSpec(self.catalog, [id_spec, name_spec], [self.id_column])

    @property
    def bridge_spec(self) -> TableSpec:
        foreign_keys = [
            ForeignKey("show_id", SHOWS.name),
            ForeignKey(self.id_column, self.catalog),
        ]
        return TableSpec(
            self.bridge,
            [_SHOW_ID, ColumnSpec(self.id_column, "INT")],
            primary_key=["show_id", self.id_column],
            foreign_keys=foreign_keys if self.strict else (),
        )


ACTORS = ListColumn("cast_list", "actors", "actor_id", 500, strict=False)
DIRECTORS = ListColumn("director", "directors", "director_id", 255)
COUNTRIES = ListColumn("country", "countries", "country_id", 100)
GENRES = ListColumn("listed_in", "genres", "genre_id", 100)
LISTS = (ACTORS, DIRECTORS, COUNTRIES, GENRES)

# All tables in load order.
SPECS = (
    ACTORS.catalog_spec,
    SHOWS,
    ACTORS.bridge_spec,
    *(list_col.catalog_spec for list_col in LISTS[1:]),
    *(list_col.bridge_spec for list_col in LISTS[1:]),
)


def shows(titles: DataFrame, order_by: str = ROW_NO) -> DataFrame:
    """Return the first row per show, without the list columns.

    Missing date, year, rating and duration values are filled with defaults.
    """
    deduped = extract_entity(
        titles, "show_id", SHOWS.column_names[1:], order_by, keep_first_of_few
    )
    return fill_integer(
        fill_text(deduped, ["date_added", "rating", "duration"]), "release_year"
    )


def catalog(titles: DataFrame, list_col: ListColumn) -> DataFrame:
    """Build an (id, name) catalog from the list items of all rows, including duplicate shows."""
    return build_catalog(
        explode_items(titles, list_col.column), "name", list_col.id_column
    )


def bridge(titles: DataFrame, list_col: ListColumn, catalog_df: DataFrame) -> DataFrame:
    """Build a (show_id, id) bridge table with one row per list item occurrence."""
    return build_bridge(
        explode_items(titles, list_col.column, keep=["show_id"]), catalog_df
    )


def normalize(titles: DataFrame, order_by: str = ROW_NO) -> dict[str, DataFrame]:
    """Return the nine normalized tables in load order. Bridge tables are not deduplicated."""
    require_columns(titles, [order_by, *(field.name for field in LAYOUT.fields)])
    tables = {SHOWS.name: shows(titles, order_by)}
    for list_col, catalog_df in zip(
        LISTS, run_concurrently(lambda c: catalog(titles, c), LISTS)
    ):
        tables[list_col.catalog] = catalog_df
        tables[list_col.bridge] = bridge(titles, list_col, catalog_df)
    return {spec.name: tables[spec.name] for spec in SPECS}


def filter_non_null_show_ids(titles: DataFrame) -> DataFrame:
    """Return the rows with a non-null show_id."""
    return titles.where(col("show_id").isNotNull())


def deduplicate_shows(titles: DataFrame, *columns: str) -> DataFrame:
    """Return show_id, row_no and `columns` from the first row per non-null show_id.

    Missing values are not filled.
    """
    return keep_first(
        filter_non_null_show_ids(titles).select("show_id", ROW_NO, *columns),
        ["show_id"],
        ROW_NO,
    )


def extract_named_links(
    titles: DataFrame, list_col: ListColumn, item: str
) -> DataFrame:
    """Return (show_id, `item`) pairs, excluding null show IDs and missing or empty items."""
    items = explode_items(
        filter_non_null_show_ids(titles), list_col.column, ["show_id"], item
    )
    return items.where(is_present_and_nonempty(col(item)))
