"""Deterministic train/test split."""

from pyspark.sql import Column
from pyspark.sql.functions import col

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str) -> Column:
    """Return whether a row belongs to the test set. Null IDs are never held out."""
    return (col(id_column) % HOLDOUT_MODULUS).eqNullSafe(0)
