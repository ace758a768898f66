"""Near-duplicate titles: pairs of videos whose titles share almost all their words.

Titles are compared as distinct word sets, so a title that many videos carry
is compared once.  At a similarity of 9/10, two different sets of up to 19
words together can differ by one word at most, which makes one of them the
other without that word: an equality join finds exactly those pairs, however
common their words are.  Only sets of 18 words or more can be alike in other
ways, and those are matched on their rarest words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.text import title_word_set
from trendlake.operators.entries import latest_records
from trendlake.schemas import DEFAULT_TOPIC
from trendlake.workspace import cut_lineage


def title_sets(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each video's title word set, from its latest record; titles without words are left out."""
    latest = latest_records(log, topic, ["snippet.title"])
    sets = latest.select("video_id", title_word_set(F.col("title")).alias("words"))
    return sets.where(F.size("words") > 0)


def one_word_apart(sets: DataFrame, smallest: int) -> DataFrame:
    """Pairs (a, b) of word sets where a is b without one word, b holding at least `smallest` words."""
    larger = sets.where(F.size("words") >= smallest).select(
        F.col("words").alias("b"), F.explode(F.transform("words", lambda w: F.array_remove("words", w))).alias("a")
    )
    return larger.join(sets.select(F.col("words").alias("a")), "a").select("a", "b")


def sharing_rare_words(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs (a, b) of word sets that may share num/den of their words.

    Such sets share a word among the first |x| - ceil(t|x|) + 1 of each in any
    fixed order of all words; rare words come first.
    """
    words = sets.select("words", F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("sets"))
    rank = F.row_number().over(Window.partitionBy("words").orderBy("sets", "word"))
    size = F.size("words")
    first = size - F.ceil(size * num / den) + 1
    rare = words.join(counts, "word").withColumn("rank", rank).where(F.col("rank") <= first)
    a, b = (rare.select("word", F.col("words").alias(side)) for side in "ab")
    alike = (F.size("a") * den >= F.size("b") * num) & (F.size("b") * den >= F.size("a") * num)
    return a.join(b, "word").where((F.col("a") < F.col("b")) & alike).select("a", "b").distinct()


def similar_pairs(sets: DataFrame, num: int = 9, den: int = 10) -> DataFrame:
    """Pairs (video_a < video_b) whose word sets have a Jaccard index of at least num/den."""
    sets = sets.select("video_id", F.array_sort("words").alias("words"))
    texts = sets.select("words").distinct()
    # Two sets may differ by d words once they hold d / (1 - t) words together.
    one, two = (-(-d * den // (den - num)) for d in (1, 2))
    inter, union = F.size(F.array_intersect("a", "b")), F.size(F.array_union("a", "b"))
    near = one_word_apart(texts, one).where(F.size("b") < two)
    long = sharing_rare_words(texts.where(F.size("words") * den >= two * num), num, den).where(union >= two)
    different = near.unionByName(long).where(inter * den >= union * num).select("a", "b", (inter / union).alias("similarity"))

    left, right = (sets.select(F.col("video_id").alias(f"_{side}"), F.col("words").alias(side)) for side in "ab")
    copies = left.join(right, F.col("a") == F.col("b")).where("_a < _b").select("_a", "_b", F.lit(1.0).alias("similarity"))
    others = different.join(left, "a").join(right, "b").select("_a", "_b", "similarity")
    return copies.unionByName(others).select(
        F.least("_a", "_b").alias("video_a"), F.greatest("_a", "_b").alias("video_b"), "similarity"
    )


def near_duplicate_titles(log: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Pairs of different videos whose titles have Jaccard similarity of at least 0.9.

    The word sets are stored first, so the log is parsed once for all comparisons.
    """
    return similar_pairs(cut_lineage(title_sets(log, topic)))
