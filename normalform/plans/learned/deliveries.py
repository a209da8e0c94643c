"""Schema matching: identify the columns of an input file from their values alone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    floor,
    left,
    length,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    right,
    when,
    xxhash64,
)

from normalform.execution import materialize
from normalform.functions.numbers import NUMBER_PATTERN
from normalform.functions.text import LIST_SEPARATOR
from normalform.learning.naive_bayes import classify
from normalform.plans.deliveries.inspection import read_raw_files
from normalform.plans.learned.holdout import is_held_out
from normalform.plans.retail import model as retail
from normalform.plans.titles import model as titles
from normalform.sources.csv_layouts import validate_records, layout_headers

LAYOUTS = (titles.LAYOUT, retail.LAYOUT)


def learned_column_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the name of each required column in the titles and retail files from its values."""
    records = validate_records(read_raw_files(spark, data_dir), LAYOUTS)
    keys = ["file_id", "dataset", "column_name"]
    headers = layout_headers(LAYOUTS)
    values = (
        records.where(col("problem").isNull())
        .select("file_id", "dataset", posexplode_outer("texts").alias("index", "value"))
        .withColumn("column_name", headers[col("index")])
        .select(*keys, "value")
        .dropna()
        .distinct()
    )
    # Hash the dataset into each token so that only that dataset's columns are candidates.
    tokens = materialize(
        values.select(
            *keys,
            posexplode(_extract_value_features(col("value"))).alias("trait", "text")
        )
        .select(*keys, xxhash64("dataset", "trait", "text").alias("token"))
        .distinct()
        .withColumn("label", when(~is_held_out("file_id"), col("column_name")))
    )
    classified = classify(tokens.drop("token").distinct(), tokens, keys)
    predicted = when(array_contains(headers, col("predicted")), col("predicted"))
    return classified.select(
        "file_id",
        "column_name",
        is_held_out("file_id").alias("is_test"),
        predicted.otherwise(headers[0]).alias("predicted_name"),
    )


def _extract_value_features(value: Column) -> Column:
    """Return string features: pattern, prefix, suffix, length bin, separator count, magnitude."""
    pattern = value
    for char_class, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\d", "9"),
    ):
        pattern = regexp_replace(pattern, char_class, symbol)
    length_bin = floor(2 * log2(length(value)))
    separator_count = regexp_count(value, lit(LIST_SEPARATOR))
    magnitude = floor(
        log2(F.abs(when(value.rlike(NUMBER_PATTERN), value).cast("double")))
    )
    affixes = left(value, lit(1)), right(value, lit(2))
    return array(
        pattern,
        *affixes,
        *(x.cast("string") for x in (length_bin, separator_count, magnitude))
    )
