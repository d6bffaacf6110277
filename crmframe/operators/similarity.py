"""Texts that are spelled alike, found without comparing every two of them.

A text is the set of its parts, all sequences of three characters in it.
Two texts are similar if enough of the parts that either has are in both.
Any two such texts share one of their rarest parts: with the parts of each
text sorted from rare to common, the first few of them are enough to find
every partner. Only texts that meet there are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmframe.operators.lookup import dealt_out
from crmframe.session import ensure_checkpoint_dir


def spelling(text: Column) -> Column:
    """A name as it is compared: lower-cased, each run of white space one space, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Z}\x{85}]+", " "))


def text_parts(text: Column) -> Column:
    """All different sequences of three characters; a shorter text is its own only part, an empty one has none."""
    places = F.sequence(F.lit(1), F.greatest(F.char_length(text) - 2, F.lit(1)))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.array_distinct(F.transform(places, lambda k: F.substring(text, k, F.lit(3)))))


def similar_texts(left: DataFrame, right: DataFrame, left_col: str, right_col: str, least: float = 0.6) -> DataFrame:
    """All pairs of a left and a right text whose similarity is ``least`` or more.

    Output: ``left_col, right_col, similarity``, each pair of stored
    spellings once. Similarity is the number of parts that both have by the
    number that at least one has, after ``spelling``. Null and empty texts
    are in no pair.
    """
    def spelled(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.col(column).alias("stored"), spelling(F.col(column)).alias("text")).where("text != ''").distinct()

    ensure_checkpoint_dir(left.sparkSession)
    names = spelled(left, left_col), spelled(right, right_col)
    parts = names[0].select("text").union(names[1].select("text")).distinct().select("text", F.explode(text_parts(F.col("text"))).alias("part"))
    # Numbers stand for the parts from here on, as they are compared faster.
    rarity = parts.groupBy("part").agg(F.count(F.lit(1)).alias("texts")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    # A text's parts meet again in one row; it is as long as the text.
    sets = (parts.join(dealt_out(rarity), "part").groupBy("text")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("texts", "number"))), lambda p: p["number"]).alias("parts")).checkpoint())

    def keyed(texts: DataFrame, side: str) -> DataFrame:
        own = sets.join(texts.select("text").distinct(), "text", "left_semi")
        telling = F.size("parts") - F.ceil(F.size("parts") * F.lit(least) - 1e-9).cast("int") + 1
        own = own.withColumn("first", F.slice("parts", F.lit(1), telling))
        return own.select(F.struct("text", "parts", "first").alias(side), F.posexplode("first").alias(f"{side}_at", "part"))

    common = F.size(F.array_intersect("a.parts", "b.parts"))
    sizes = F.size("a.parts"), F.size("b.parts")
    # No part before the first common one is shared, so only it and those behind it can be.
    at_most = F.least(sizes[0] - F.col("a_at"), sizes[1] - F.col("b_at"))
    met = (keyed(names[0], "a").join(keyed(names[1], "b"), "part")
           .where(at_most >= (sizes[0] + sizes[1]) * F.lit(least / (1 + least)) - 1e-9)
           .where((F.least(*sizes) >= F.greatest(*sizes) * F.lit(least) - 1e-9)
                  # Texts that meet at several parts are compared at the first of them only.
                  & (F.get(F.array_intersect("a.first", "b.first"), F.lit(0)) == F.col("part"))))
    alike = (met.select(F.col("a.text").alias("a"), F.col("b.text").alias("b"), (common / (sizes[0] + sizes[1] - common)).alias("similarity"))
             .where(F.col("similarity") >= least))
    return (alike.join(names[0].select(F.col("text").alias("a"), F.col("stored").alias("_left")), "a")
            .join(names[1].select(F.col("text").alias("b"), F.col("stored").alias("_right")), "b")
            .select(F.col("_left").alias(left_col), F.col("_right").alias(right_col), "similarity"))
