"""A content-addressed archive of WARC records.

Each distinct payload is stored once, under its SHA-256 digest.  The exact
header block of every record is stored apart from it.  Joining the two on the
digest gives back the original records, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100

#: Says that a revisit's payload is the one it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE = "\r\n"


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_LINE)), F.lit(""))


def _record_uri(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), record_id.cast("string"), F.lit(">"))


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    date_col: str | None = None,
) -> None:
    """Write one record per page into a new archive at path.

    The payload is the page's text in UTF-8; a null text is an empty payload.
    Of the pages with equal payloads of at least 100 bytes, the one with the
    smallest id becomes a response and the others revisit it.  Smaller payloads
    are always responses.  Rows that repeat an id and payload give equal
    records.  A page without an id revisits one that has one, if any, and else
    is a response.  A null url leaves out the target line; control characters
    and spaces in a url are percent-encoded, so that a header stays one line.

    Records are dated by the timestamps in date_col, or where there are none by the
    time of archiving.  A page without an id is named by its payload's digest.
    """
    fetched = F.coalesce(F.col(date_col), F.current_timestamp()) if date_col else F.current_timestamp()
    date = F.date_format(F.to_utc_timestamp(fetched, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payload = F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8")
    work = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), date.alias("date"), payload.alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("bytes")
    )
    first = work.groupBy("digest").agg(F.min("id").alias("first"))
    # Copies are equal, so each task sends on one of them only.
    work.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")

    revisit = (F.col("bytes") >= MIN_REVISIT_BYTES) & ~F.col("id").eqNullSafe(F.col("first"))
    safe_url = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", " ", "%20"), "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit(f"WARC/1.1{_LINE}"),
        _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", F.coalesce(_record_uri(F.col("id")), F.concat(F.lit("<urn:sha256:"), F.col("digest"), F.lit(">")))),
        _field("WARC-Date", F.col("date")),
        _field("WARC-Target-URI", safe_url),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _field("WARC-Profile", F.when(revisit, F.lit(REVISIT_PROFILE))),
        _field("WARC-Refers-To", F.when(revisit, _record_uri(F.col("first")))),
        _field("Content-Length", F.col("bytes").cast("string")),
        F.lit(_LINE),
    )
    work.select("id", "url", "date", "digest", "bytes").join(first, "digest").select(
        F.encode(header, "UTF-8").alias("header"), "digest"
    ).write.parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild the records of an archive.

    Returns the exact header block, the payload with its length, whether its
    bytes still have the digest they are stored under, and the header's fields.
    Columns that a caller leaves out are never read or shuffled.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        (F.sha2("payload", 256) == F.col("digest")).alias("verified"),
    )
    text = F.decode("header", "UTF-8")
    field = lambda name, value: F.regexp_extract(text, rf"\r\n{name}: {value}\r\n", 1)
    record = lambda name: field(name, r"<urn:record:(-?\d+)>").try_cast("long")
    headers = spark.read.parquet(f"{path}/headers").select(
        "header",
        record("WARC-Record-ID").alias("record_id"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        record("WARC-Refers-To").alias("refers_to"),
        field("WARC-Payload-Digest", r"sha256:(\w+)").alias("digest"),
    )
    return headers.join(payloads, "digest", "left")
