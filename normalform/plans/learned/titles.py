"""Genre classification for shows and record linkage from cast names to stored actors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, get, lower, when

from normalform.execution import materialize, spread
from normalform.functions.text import is_present_and_nonempty, split_list, strip, words
from normalform.learning.linkage import link_names
from normalform.learning.naive_bayes import classify
from normalform.operators.catalogs import explode_items
from normalform.plans.learned.holdout import is_held_out
from normalform.plans.titles import model
from normalform.sources.tables import ROW_NO, read_table


def learned_genre_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each show's main genre from the words in its title and description."""
    flat = read_table(spark, data_dir, "title_rows")
    main_genre = strip(get(split_list(col("listed_in")), 0))
    shows = materialize(
        model.deduplicate_shows(flat, "title", "description", "listed_in")
        .select(
            "show_id",
            is_held_out(ROW_NO).alias("is_test"),
            when(is_present_and_nonempty(main_genre), main_genre).alias("known_genre"),
            lower(concat_ws(" ", "title", "description")).alias("text"),
        )
        .withColumn("label", when(~col("is_test"), col("known_genre")))
    )
    token = explode(words(col("text"))).alias("token")
    tokens = spread(shows).select("show_id", "label", token)
    return classify(shows, tokens, ["show_id"]).select(
        "show_id", "is_test", "known_genre", col("predicted").alias("predicted_genre")
    )


def learned_actor_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each incoming cast name to the most likely stored actor, or null if it appears new.

    `shared_shows` counts the shows listing that name that are already linked to the matched actor.
    """
    cast = explode_items(
        read_table(spark, data_dir, "title_rows"), "cast_list", ["show_id"]
    )
    matches = link_names(
        cast.where(is_present_and_nonempty(col("name"))),
        read_table(spark, data_dir, "stored_actors").select("actor_id", "actor_name"),
        read_table(spark, data_dir, "stored_show_actors").select("show_id", "actor_id"),
    )
    return matches.toDF(
        "actor_name", "actor_id", "stored_name", "shared_shows", "match_probability"
    )
