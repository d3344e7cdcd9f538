"""What customers talk about: reviews sorted into themes by the terms they use.

Themes are the groups of spherical k-means over the reviews' search vectors. A theme's
centre is the sum of its reviews' vectors, scaled to length 1, and reviews move to the
closest centre until hardly any would move again. The reviews stay distributed; only the
centres, at most ``THEMES`` weights for each term of the vocabulary, meet all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.lexicon import POSITIVE
from revscope.functions.numbers import share_pct
from revscope.operators.retrieval import fit_index
from revscope.sources.tables import materialize

THEMES = 10
# Themes are settled once no more than this share of the reviews would move.
UNSETTLED = 0.005
# Closeness that differs by less counts as equal.
EQUAL = 1e-7
HEAVIEST_TERMS = 10


@dataclass
class Themes:
    """``members``: review_id, theme; ``centres``: theme, term, weight."""

    members: DataFrame
    centres: DataFrame

    def heaviest_terms(self) -> DataFrame:
        """``(theme, rank, term, weight)``: the terms that mark each theme most."""
        order = Window.partitionBy("theme").orderBy(F.desc("weight"), "term")
        return (self.centres.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= HEAVIEST_TERMS)
                .select("theme", "rank", "term", "weight"))

    def sizes(self, reviews: DataFrame) -> DataFrame:
        """``(theme, reviews, positive_pct)``."""
        return (self.members.where("theme IS NOT NULL").join(reviews.select("review_id", "sentiment"), "review_id").groupBy("theme")
                .agg(F.count(F.lit(1)).alias("reviews"), share_pct(F.col("sentiment") == POSITIVE).alias("positive_pct")))


def _centres(vectors: DataFrame, members: DataFrame) -> DataFrame:
    """``(theme, term, weight)``: each theme's summed vectors, scaled to length 1."""
    sums = vectors.join(members.select("text_id", "theme"), "text_id").groupBy("theme", "term").agg(F.sum(F.col("weight") * F.col("copies")).alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("theme")))
    return sums.withColumn("weight", F.col("weight") / length)


def closest_themes(vectors: DataFrame, centres: DataFrame) -> DataFrame:
    """``(text_id, copies, theme, closeness, by_theme)``: the closest centre of each vector, ties to the lower number."""
    by_term = centres.groupBy("term").agg(*(F.coalesce(F.sum(F.when(F.col("theme") == k, F.col("weight"))), F.lit(0.0)).alias(f"w{k}")
                                            for k in range(1, THEMES + 1)))
    scores = (vectors.join(F.broadcast(by_term), "term", "left").groupBy("text_id")
              .agg(F.first("copies").alias("copies"), F.array(*(F.coalesce(F.sum(F.col("weight") * F.col(f"w{k}")), F.lit(0.0))
                                                                for k in range(1, THEMES + 1))).alias("by_theme")))
    closeness = F.array_max("by_theme")
    return scores.select("text_id", "copies", F.array_position("by_theme", closeness).cast("int").alias("theme"), closeness.alias("closeness"), "by_theme")


def _with_every_theme(members: DataFrame) -> DataFrame:
    """Give themes that lost all reviews the texts that fit their own theme worst."""
    used = {r.theme for r in members.select("theme").distinct().collect()}
    empty = [k for k in range(1, THEMES + 1) if k not in used]
    if not empty:
        return members
    # The closest text of each theme stays, so that filling one theme does not empty another.
    place = Window.partitionBy("theme").orderBy(F.desc("closeness"), "text_id")
    worst = (members.withColumn("_place", F.row_number().over(place)).where("_place > 1").orderBy("closeness", "text_id").limit(len(empty))
             .select("text_id", F.get(F.array(*map(F.lit, empty)), F.row_number().over(Window.orderBy("closeness", "text_id")) - 1).alias("_new")))
    return members.join(F.broadcast(worst), "text_id", "left").withColumn("theme", F.coalesce("_new", "theme")).drop("_new")


def _first_members(vectors: DataFrame) -> DataFrame:
    """Begin with the texts that use one of the weightiest terms, a theme for each."""
    seeds = vectors.groupBy("term").agg(F.sum(F.col("weight") * F.col("copies")).alias("total")).orderBy(F.desc("total"), "term").limit(THEMES)
    numbered = seeds.select("term", F.row_number().over(Window.orderBy(F.desc("total"), "term")).alias("theme"))
    return vectors.join(F.broadcast(numbered), "term").groupBy("text_id").agg(F.max_by("theme", F.struct("weight", "theme")).alias("theme"))


def find_themes(reviews: DataFrame, stop_words: DataFrame | None) -> Themes:
    """Sort reviews into ``THEMES`` themes, numbered from 1, by the terms of their texts.

    Reviews without a vocabulary term have no theme; texts that are equal in lower case
    share one. Every theme occurs when there are enough different texts.
    """
    texts = reviews.select("review_id", F.sha2(F.lower(F.coalesce("review_text", F.lit(""))), 256).alias("_text"))
    alike = texts.groupBy("_text").agg(F.min("review_id").alias("text_id"), F.count(F.lit(1)).alias("copies"))
    same = materialize(texts.join(alike, "_text").select("review_id", "text_id", "copies"), "theme_texts")
    index = fit_index(reviews.select("review_id", "review_text"), stop_words, "review_id", "review_text")
    first = same.where("review_id = text_id").select("review_id", "text_id", "copies")
    vectors = materialize(index.postings.join(first, "review_id").select("text_id", "copies", "term", "weight").repartition("text_id"), "theme_vectors")

    centres = _centres(vectors, _first_members(vectors))
    members = materialize(_with_every_theme(closest_themes(vectors, centres)), "themes")
    while True:
        centres = materialize(_centres(vectors, members), "centres")
        nearest = materialize(closest_themes(vectors, centres), "themes")
        own = nearest.join(members.select("text_id", F.col("theme").alias("own")), "text_id")
        moves: Column = F.col("closeness") > F.get("by_theme", F.col("own") - 1) + EQUAL
        total, moving = own.agg(F.sum("copies"), F.sum(F.when(moves, F.col("copies")).otherwise(0))).first()
        if not total or moving <= UNSETTLED * total:
            return Themes(same.join(members.select("text_id", "theme"), "text_id", "left").select("review_id", "theme"), centres)
        kept = own.withColumn("theme", F.when(moves, F.col("theme")).otherwise(F.col("own"))).drop("own")
        members = materialize(_with_every_theme(kept), "themes")
