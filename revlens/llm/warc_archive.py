"""A content-addressed web archive.

Payload bytes are stored once each, under their SHA-256 digest; the exact WARC header of
every record is kept separately. The first record with a payload is its ``response``, later
ones are ``revisit`` records that refer to it. Reading joins headers with payloads, checks
every payload against its digest and gives the original records back. The archive can also
be exported as plain WARC files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
END = CRLF * 2  # closes a header and, in WARC files, a record
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32, as WARC headers write it: four groups of 40 bits, eight signs each."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i * 10 + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32)


def _header(date: str) -> Column:
    """The WARC header of a record with columns id, uri, first, sha1, sha256, bytes."""
    revisit = F.col("revisit")
    uri = F.regexp_replace(F.col("uri"), r"[\x00-\x20\x7F]", "%20")  # a header value is one line
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: <urn:record:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
             F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Target-URI: "), uri),
             F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
             F.concat(F.lit("WARC-Block-Digest: sha256:"), F.col("sha256")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:record:"), F.col("first").cast("string"), F.lit(">"))),
             F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
             F.lit("Content-Type: text/html"),
             F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("bytes")).cast("string"))]
    return F.concat_ws(CRLF, *lines)  # leaves out null lines


def write_archive(records: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Store ``records`` (id long, uri string, payload binary) under the new ``folder``.

    Of records with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest id is the response; all records with smaller payloads are responses. A null
    payload is empty, a null uri is left out of the header. Rows that repeat the id of a
    response are responses too. Records without id are kept and never referred to, unless
    no other record has their payload; then each is a response.
    """
    spark = records.sparkSession
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    known = (records.select("id", "uri", payload.alias("payload"))
             .select("id", "uri", F.sha2("payload", 256).alias("sha256"), base32_sha1(F.col("payload")).alias("sha1"),
                     F.octet_length("payload").alias("bytes")))
    known.groupBy("sha256").agg(F.min("id").alias("first")).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    revisit = (F.col("bytes") >= min_bytes) & F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    (known.join(first, "sha256").withColumn("revisit", revisit)
     .select(_header(date).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(f"{folder}/headers"))
    (records.select(payload.alias("payload")).select(F.sha2("payload", 256).alias("sha256"), "payload")
     .groupBy("sha256").agg(F.any_value("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{folder}/payloads"))


def _field(name: str, pattern: str = "[^\r]*") -> Column:
    value = F.regexp_extract("header", rf"(?:^|\n){name}: ({pattern})", 1)
    return F.when(value != "", value)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive with their full payloads, revisits included.

    (id, record_type, refers_to, uri, header, payload, payload_bytes, payload_digest); the
    last two are computed from the stored bytes. A payload that does not match its digest
    stops the job.
    """
    number = "<urn:record:(-?[0-9]+)>"
    headers = (spark.read.option("lineSep", END).text(f"{folder}/headers").select(F.col("value").alias("header"))
               .select("header", F.regexp_extract("header", f"\nWARC-Record-ID: {number}", 1).try_cast("long").alias("id"),
                       _field("WARC-Type").alias("record_type"),
                       F.regexp_extract("header", f"\nWARC-Refers-To: {number}", 1).try_cast("long").alias("refers_to"),
                       _field("WARC-Target-URI").alias("uri"),
                       F.regexp_extract("header", "\nWARC-Block-Digest: sha256:([0-9a-f]+)", 1).alias("sha256")))
    intact = F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("sha256")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256"))))
    payloads = (spark.read.parquet(f"{folder}/payloads")
                .select(intact.alias("sha256"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
                        base32_sha1(F.col("payload")).alias("payload_digest")))
    return headers.join(payloads, "sha256").select("id", "record_type", "refers_to", "uri", "header", "payload",
                                                   "payload_bytes", "payload_digest")


def export_warc(archive: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files: header, payload (none for a revisit), blank lines."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    (archive.select(F.concat("header", F.lit(END), body).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))
