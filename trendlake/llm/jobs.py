"""Jobs over a folder of Parquet tables: each reads whole tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import language, toxicity, warc
from trendlake.llm.byte_pairs import decode_ids, encode_texts
from trendlake.llm.decontamination import find_benchmark_items
from trendlake.llm.html_text import extract_text
from trendlake.llm.licenses import scan_licenses
from trendlake.llm.near_duplicates import near_duplicates
from trendlake.llm.packing import pack
from trendlake.llm.ranked_search import rank_documents
from trendlake.llm.source_divergence import source_divergence
from trendlake.llm.url_filter import domain_rule, filter_urls
from trendlake.tables import read_table
from trendlake.workspace import run_folder

#: Decisions for whole domains and their sections, beside the general list of unwanted sites.
SITE_RULES = [
    *domain_rule("allow", "org"),
    *domain_rule("block", "example.org", "/es/"),
    *domain_rule("block", "example.org", "/en/1"),
    *domain_rule("allow", "com", "/fr/"),
    *domain_rule("block", "com", "/de/"),
]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(id_col: str, folds: int) -> Column:
    """A lasting split of rows for held-out tests."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archive back and describe its records."""
    path = run_folder(spark, "archive")
    warc.write_archive(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archive(spark, path).select(
        F.col("record_id").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
        "verified",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned without the held-out third."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be used."""
    return filter_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and give digests of both."""
    docs = read_table(spark, tables_dir, "documents")
    encoded = encode_texts(docs, tokenizer_path(), keep=["doc_id"]).select(
        "ids",
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
    )
    decoded = decode_ids(encoded, tokenizer_path(), keep=["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
