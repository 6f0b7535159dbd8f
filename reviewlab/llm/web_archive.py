"""A content-addressed web archive.

Each distinct payload is stored once, under its SHA-256 digest. The exact
WARC header of every record is stored separately and points to its payload,
so the original records come back, byte for byte, through a join.

One capture of a payload is a ``response`` record; the others are ``revisit``
records that refer to it. Pages come without their HTTP head, so responses get
a minimal one, which is stored with the record's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlab.llm.storage import written
from reviewlab.session import output_dir
from reviewlab.sources.tables import read_table

MIN_REVISIT_BYTES = 0


def base32_sha1(payload: Column) -> Column:
    """The bare upper-case base32 form of a SHA-1 digest: eight characters per ten hex digits."""
    code = F.sha1(payload)
    part = [F.lpad(F.conv(F.substring(code, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*part), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(kind: Column) -> Column:
    """The header block of a record and, for responses, the HTTP head; each ends in its blank line."""
    page = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("n_bytes").cast("string"), F.lit("\r\n\r\n")
    )
    revisit = kind == "revisit"
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: <"), F.col("record"), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), page)),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <"), F.col("owner.record"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.octet_length(http) + F.col("n_bytes")).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"), F.when(revisit, F.lit("")).otherwise(http))


def write_archive(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive a table of page_id, url and html under ``path``, one record per row.

    A null html is an empty payload, and a page without a url is named by its
    page_id. Of the records with equal payloads the one with the largest
    page_id is the response; rows that share this page_id all are, and so are
    rows without a page_id. Payloads under ``min_revisit_bytes`` are never
    revisited. The record date is the time of archiving.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    record = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")), F.lit(":"), F.uuid())
    # Stored first, since a second reading would draw other record ids.
    facts = written(
        pages.select(
            "page_id", "url", "digest", F.octet_length("payload").cast("bigint").alias("n_bytes"),
            base32_sha1(F.col("payload")).alias("sha1"), record.alias("record"),
        ),
        "web-archive-records",
    )
    owners = facts.groupBy("digest").agg(F.max(F.struct("page_id", "record")).alias("owner"))
    kind = F.when(
        (F.col("page_id") == F.col("owner.page_id")) | (F.col("n_bytes") < min_revisit_bytes) | F.col("page_id").isNull(), "response"
    ).otherwise("revisit")
    facts.join(owners, "digest").select("page_id", "digest", _header(kind).alias("header")).write.parquet(f"{path}/headers")
    unique = pages.select("digest", "payload").dropDuplicates(["digest"])
    unique.write.option("compression", "zstd").parquet(f"{path}/payloads")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: (page_id, header, payload, payload_bytes, payload_digest).

    Every stored payload is hashed again; one that no longer matches its
    address stops the job. ``payload`` is the full payload for revisits too.
    """
    stored = spark.read.parquet(f"{path}/payloads").select(
        F.col("digest").alias("address"),
        "payload",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.when(F.sha2("payload", 256) == F.col("digest"), base32_sha1(F.col("payload")))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
        .alias("payload_digest"),
    )
    headers = spark.read.parquet(f"{path}/headers")
    return headers.join(stored, headers["digest"] == stored["address"]).drop("digest", "address")


def record_bytes(header: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; revisits carry no payload."""
    body = F.when(header.contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(payload)
    return F.concat(F.encode(header, "UTF-8"), body, F.lit(b"\r\n\r\n"))


def archive_pages_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Archive all pages, read the archive back and list its records.

    Per record: page_id, payload_bytes, payload_digest, record_type and, for
    revisits, the page_id of the response they refer to.
    """
    path = path or output_dir(spark, "web-archive")
    write_archive(read_table(spark, base, "pages", ["page_id", "url", "html"]), path)
    refers = F.regexp_extract("header", r"\r\nWARC-Refers-To: <urn:page:(-?\d+):", 1)
    return read_records(spark, path).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        F.when(refers != "", refers).cast("bigint").alias("refers_to"),
    )
