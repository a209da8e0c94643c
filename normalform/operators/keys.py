"""Discovery of undeclared primary keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from normalform.functions.constants import typed_literal, create_literal_table
from normalform.operators.column_sets import ColumnSets, in_passes, next_level

# Target number of sampled hashes per column set, for a standard error of about 1%.
_HASHES_PER_ESTIMATE = 8192


def discover_keys(
    df: DataFrame, required_percent: int, max_size: int | None = None
) -> DataFrame:
    """Find minimal column sets that distinguish at least `required_percent` of the distinct rows.

    Supersets of a key are keys and subsets of a non-key are not, so exact counts of the minimal
    keys and the maximal non-keys classify every set. A level-wise search locates that border using
    cardinality estimates. The border is then verified with exact counts, and the search repeats
    until it is stable, so the result is exact.
    """
    table = ColumnSets.of_distinct_rows(df)
    row_count = table.row_count
    threshold = -(-row_count * required_percent // 100)
    estimates: dict[tuple[str, ...], float] = {}
    exact_counts: dict[frozenset[str], int] = {}

    def is_likely_key(columns: tuple[str, ...]) -> bool:
        if any(
            known.issubset(columns)
            for known, count in exact_counts.items()
            if count >= threshold
        ):
            return True
        if any(
            known.issuperset(columns)
            for known, count in exact_counts.items()
            if count < threshold
        ):
            return False
        return estimates[columns] >= threshold

    while True:
        minimal_keys, maximal_non_keys = [], set()
        level = [(name,) for name in sorted(df.columns) if row_count]
        while level:
            if unestimated := [
                columns for columns in level if columns not in estimates
            ]:
                estimates |= _estimate_distinct(table, unestimated, row_count)
            non_keys = {columns for columns in level if not is_likely_key(columns)}
            minimal_keys += [columns for columns in level if columns not in non_keys]
            maximal_non_keys -= {
                (*c[:i], *c[i + 1 :]) for c in non_keys for i in range(len(c))
            }
            maximal_non_keys |= non_keys
            level = [] if len(level[0]) == max_size else next_level(non_keys)
        unverified = [
            c
            for c in [*minimal_keys, *sorted(maximal_non_keys)]
            if frozenset(c) not in exact_counts
        ]
        if not unverified:
            break
        exact_counts |= zip(
            map(frozenset, unverified), table.distinct_counts(unverified)
        )

    return create_literal_table(
        df.sparkSession,
        [
            (columns, exact_counts[frozenset(columns)], row_count)
            for columns in minimal_keys
        ],
        "key_columns array<string>, distinct_count bigint, row_count bigint",
    )


def _estimate_distinct(
    table: ColumnSets, column_sets: Sequence[tuple[str, ...]], row_count: int
) -> dict[tuple[str, ...], float]:
    """Estimate each column set's cardinality by counting the distinct hashes below a threshold.

    All sets must be the same size. Cells are hashed once per row, and a combination's hash is the
    XOR of its cells' hashes.
    """
    fraction = min(1.0, _HASHES_PER_ESTIMATE / row_count)
    cell_hashes = ", ".join(
        f"xxhash64({i}, cells[{i}])" for i in range(len(table.columns))
    )
    combined_hash = " ^ ".join(
        f"hashes[positions[{i}]]" for i in range(len(column_sets[0]))
    )
    estimates = {}
    for batch in in_passes(column_sets):
        positions = typed_literal(
            [table.positions(columns) for columns in batch], "array<array<int>>"
        )
        sample_df = (
            table.rows.selectExpr(f"array({cell_hashes}) AS hashes")
            .select("hashes", posexplode(positions).alias("set", "positions"))
            .selectExpr("set", f"({combined_hash}) >>> 2 AS hash")
            .where(col("hash") < int(fraction * 2**62))
        )
        counts = dict(sample_df.distinct().groupBy("set").count().collect())
        estimates |= {
            columns: counts.get(i, 0) / fraction for i, columns in enumerate(batch)
        }
    return estimates
