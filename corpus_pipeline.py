"""A training corpus from raw documents, in five stages.

Each stage takes what the one before it kept.  All but the last return the
columns of documents; the last returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import language, toxicity
from trendlake.llm.decontamination import find_benchmark_items
from trendlake.llm.jobs import tokenizer_path
from trendlake.llm.near_duplicates import near_duplicates
from trendlake.llm.packing import pack
from trendlake.tables import read_table
from trendlake.workspace import run_folder


def with_text(docs: DataFrame) -> DataFrame:
    """The text beside the whole row, so that no column of docs clashes with a result."""
    return docs.select("text", F.struct(*docs.columns).alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those that fit no language clearly."""
    model = language.train(docs)
    found = language.identify(with_text(docs), model, keep=["row"])
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= language.AMBIGUOUS)).select("row.*")


def not_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return toxicity.score_texts(with_text(docs), model, keep=["row"]).where("predicted = 0").select("row.*")


def with_key(docs: DataFrame) -> DataFrame:
    """Every row beside its text and a key: the id, or without one a hash of the text above all usual ids."""
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    key = F.coalesce(F.col("doc_id").cast("long"), unnamed)
    return docs.select(key.alias("__key"), "text", F.struct(*docs.columns).alias("row"))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document.

    Documents with an id are kept before those without.
    """
    named = with_key(docs)
    dropped = near_duplicates(named, id_col="__key").where(~F.col("kept")).select("__key")
    left = named.join(dropped, "__key", "left_anti")
    # Only rows of repeated documents are shuffled whole.
    repeated = named.groupBy("__key").count().where("count > 1").select("__key")
    once = left.join(repeated, "__key", "left_anti")
    again = left.join(repeated, "__key", "left_semi").groupBy("__key").agg(F.first("row").alias("row"))
    return once.select("__key", "row").union(again).select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    named = with_key(docs)
    leaks = find_benchmark_items(named, read_table(spark, tables_dir, "benchmark"), id_col="__key").select("__key").distinct()
    return named.join(leaks, "__key", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut what is left into training sequences."""
    return pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table, each stored before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = run_folder(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
