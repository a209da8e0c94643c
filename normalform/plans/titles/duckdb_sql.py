"""DuckDB SQL that defines the expected results of the titles queries."""

from normalform.plans.duckdb_sql import (
    CAST,
    CATALOGS,
    ITEMS,
    LIST_COLUMNS,
    SHOWS,
    first_row_per_key,
    strip_sql,
    union_all,
)

_FIRST_ROWS = (
    f"(FROM {first_row_per_key('title_rows', 'show_id')} WHERE show_id IS NOT NULL)"
)

_NAMED_LINKS = f"""(
    SELECT DISTINCT catalog_name, show_id, item FROM {ITEMS}
    WHERE show_id IS NOT NULL AND item NOT IN ('', 'N/A')
)"""


def _catalog_sql(name: str, id_column: str) -> str:
    return f"""
    SELECT item_id AS {id_column}, item AS name FROM {CATALOGS} WHERE catalog_name = '{name}'
    """


def _bridge_sql(name: str, id_column: str) -> str:
    return f"""
    SELECT show_id, item_id AS {id_column} FROM ({TITLES_BRIDGES}) WHERE catalog_name = '{name}'
    """


TITLES_SHOWS = f"FROM {SHOWS}"

TITLES_CATALOGS = f"SELECT catalog_name, item_id, item AS item_name FROM {CATALOGS}"

TITLES_BRIDGES = f"""
SELECT catalog_name, show_id, item_id FROM {ITEMS} JOIN {CATALOGS} USING (catalog_name, item)
"""

TITLES_ACTORS = _catalog_sql("actors", "actor_id")
TITLES_DIRECTORS = _catalog_sql("directors", "director_id")
TITLES_COUNTRIES = _catalog_sql("countries", "country_id")
TITLES_GENRES = _catalog_sql("genres", "genre_id")
TITLES_SHOWS_ACTORS = _bridge_sql("actors", "actor_id")
TITLES_SHOWS_DIRECTORS = _bridge_sql("directors", "director_id")
TITLES_SHOWS_COUNTRIES = _bridge_sql("countries", "country_id")
TITLES_SHOWS_GENRES = _bridge_sql("genres", "genre_id")

_LIST_TABLE_STATS = union_all(f"""
    SELECT '{name}', count(*), 0, coalesce(sum(length(item)), 0)::BIGINT
    FROM {CATALOGS} WHERE catalog_name = '{name}'
    UNION ALL
    SELECT 'shows_{name}', count(*), count(*) - count(show_id),
        coalesce(sum(length(show_id)), 0)::BIGINT
    FROM {ITEMS} WHERE catalog_name = '{name}'
    """ for name in LIST_COLUMNS)

TITLES_NORMALIZE = f"""
SELECT 'shows' AS table_name, count(*) AS row_count,
    4 * count(*) - count(show_id) - count(show_type) - count(title) - count(description)
        AS null_cells,
    coalesce(sum(length(
        concat(show_id, show_type, title, date_added, rating, duration, description)
    )), 0)::BIGINT AS text_chars
FROM {SHOWS}
UNION ALL {_LIST_TABLE_STATS}
"""

ACTORS_CATALOG_APPEND = f"""
SELECT actor_id, actor_name, false AS is_new FROM stored_actors
UNION ALL
SELECT (SELECT coalesce(max(actor_id), 0) FROM stored_actors) + row_number() OVER (ORDER BY item),
    item, true
FROM (SELECT item FROM {CAST} EXCEPT SELECT actor_name FROM stored_actors)
"""

ACTORS_RENUMBER = """
SELECT show_id, new_id AS actor_id, actor_name, count(*) AS merged_links
FROM stored_show_actors
JOIN (
    SELECT *, dense_rank() OVER (ORDER BY actor_name) AS new_id
    FROM stored_actors WHERE actor_name IS NOT NULL
) USING (actor_id)
GROUP BY ALL
"""

SHOW_ACTORS_SYNC = f"""
WITH wanted AS (SELECT DISTINCT show_id, item AS actor_name FROM {CAST} WHERE show_id IS NOT NULL),
present AS (
    FROM stored_show_actors LEFT JOIN stored_actors USING (actor_id)
    WHERE show_id IN (SELECT show_id FROM title_rows)
)
SELECT show_id, actor_id, actor_name, 'delete' AS link_action
FROM present ANTI JOIN wanted USING (show_id, actor_name)
UNION ALL
SELECT show_id, (SELECT min(actor_id) FROM stored_actors WHERE actor_name = wanted.actor_name),
    actor_name, 'insert'
FROM wanted ANTI JOIN present USING (show_id, actor_name)
"""

# DuckDB's edit distance counts bytes, so match on single-character deletions instead.
ACTOR_NEAR_DUPLICATES = f"""
WITH names AS (SELECT item, count(*) AS n FROM {CAST} WHERE item NOT IN ('', 'N/A') GROUP BY item),
cuts AS (
    SELECT item, n, place, item[:place - 1] || item[place + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(item) + 1)) AS place FROM names)
),
pairs AS (
    SELECT a.item AS x, b.item AS y FROM cuts a JOIN cuts b USING (place, rest) WHERE x < y
    UNION
    SELECT least(a.item, b.item), greatest(a.item, b.item)
    FROM cuts a JOIN names b ON a.rest = b.item
)
SELECT x AS name_a, y AS name_b, a.n AS occurrences_a, b.n AS occurrences_b
FROM pairs JOIN names a ON a.item = x JOIN names b ON b.item = y
"""

GENRE_TITLE_COUNTS = f"""
SELECT row_number() OVER (ORDER BY item) AS genre_id, item AS genre, count(*) AS link_count,
    count(DISTINCT show_id) AS title_count
FROM {ITEMS} WHERE catalog_name = 'genres' GROUP BY item
"""

TOP_ACTORS_PER_GENRE = f"""
SELECT g.item AS genre,
    row_number() OVER (PARTITION BY g.item ORDER BY count(*) DESC, a.item)::INT AS rank_no,
    a.item AS actor_name, count(*) AS show_count
FROM {_NAMED_LINKS} g JOIN {_NAMED_LINKS} a USING (show_id)
WHERE g.catalog_name = 'genres' AND a.catalog_name = 'actors'
GROUP BY g.item, a.item
QUALIFY rank_no <= 10
"""

COSTAR_PAIRS = f"""
SELECT a.item AS actor_a, b.item AS actor_b, count(*) AS shared_shows,
    min(nullif(release_year, 0)) AS first_year, max(nullif(release_year, 0)) AS last_year
FROM {_NAMED_LINKS} a
JOIN {_NAMED_LINKS} b USING (catalog_name, show_id)
JOIN {_FIRST_ROWS} USING (show_id)
WHERE catalog_name = 'actors' AND a.item < b.item
GROUP BY ALL HAVING count(*) >= 2
"""

_SORTED_LIST_AGGREGATES = ", ".join(
    f"string_agg(item, ', ' ORDER BY item) FILTER (catalog_name = '{name}') AS {name}"
    for name in LIST_COLUMNS
)

TITLES_REBUILD_FLAT = f"""
SELECT show_id, title, {_SORTED_LIST_AGGREGATES}
FROM {_FIRST_ROWS}
LEFT JOIN (SELECT DISTINCT catalog_name, show_id, item FROM {ITEMS}) USING (show_id)
GROUP BY show_id, title
"""

TITLES_ATOMIC_ATTRIBUTES = rf"""
WITH texts AS (
    SELECT show_id, {strip_sql("date_added")} AS added, {strip_sql("duration")} AS lasts,
        try_strptime(added, '%B %d, %Y')::DATE AS lenient_date
    FROM {_FIRST_ROWS}
)
SELECT show_id,
    if(added IN (strftime(lenient_date, '%B %d, %Y'), strftime(lenient_date, '%B %-d, %Y')),
        lenient_date, NULL) AS added_on,
    try_cast(regexp_extract(lasts, '^(\d{{1,6}}) min$', 1) AS INT) AS run_minutes,
    try_cast(regexp_extract(lasts, '^(\d{{1,6}}) Seasons?$', 1) AS INT) AS season_count,
    if(added NOT IN ('', 'N/A') AND added_on IS NULL, 1, 0)
        + if(lasts NOT IN ('', 'N/A') AND coalesce(run_minutes, season_count) IS NULL, 1, 0)
        AS unparsed_fields
FROM texts
"""
