"""A content-addressed web archive: payloads stored once, record headers kept apart.

An archive is a folder with two Parquet tables. `payloads` holds each distinct
payload under its SHA-256 digest; `records` holds the exact header bytes of
every WARC record and the digest of its payload. Joining the two gives back
each record byte for byte, and payloads are checked against their digest
whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import materialise_in_order

RECORD_ID = "urn:tillroll:page:"


def sha1_base32(data: Column) -> Column:
    """The bare upper-case base32 SHA-1 of bytes, as WARC headers state digests.

    Five hexadecimal digits are twenty bits, which are four base-32 digits.
    """
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _page_ref(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _field(header: Column, name: str, value: str) -> Column:
    return F.regexp_extract(header, rf"\r\n{name}: {value}\r\n", 1)


def _page_of(header: Column, name: str) -> Column:
    return _field(header, name, rf"<{RECORD_ID}(-?\d*)>").try_cast("long")


def write_archive(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "2000-01-01T00:00:00Z",
    revisit_from: int = 0,
) -> None:
    """Write one WARC record per page to a new archive folder.

    Of the pages with equal payloads of at least `revisit_from` bytes, the one
    with the largest page id becomes the response; the others are revisits
    that refer to it. Smaller payloads are always responses. A null html is an
    empty payload, a null url an empty target, and rows repeated with the same
    id and payload still give one response. An empty table gives an empty archive.
    `date` is the capture time written to every record.
    """
    body = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    captured = pages.select(
        F.col(page_id).alias("page_id"),
        F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("url"),
        body.alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    # Equal payloads meet here once; partial aggregation keeps one of each per task.
    captured.groupBy("digest").agg(F.any_value("payload").alias("payload")).write.parquet(f"{path}/payloads")

    facts = materialise_in_order(
        captured.select("page_id", "url", "digest", F.octet_length("payload").alias("size"), sha1_base32(F.col("payload")).alias("sha1")),
        "warc-facts",
    )
    firsts = facts.groupBy("digest").agg(F.max(F.struct("page_id", "_at")).alias("first"))
    revisit = (F.col("size") >= revisit_from) & (F.col("_at") != F.col("first._at"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _page_ref(F.col("page_id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(
            revisit,
            F.concat(
                _line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                _line("WARC-Refers-To", _page_ref(F.col("first.page_id"))),
            ),
        ).otherwise(""),
        _line("Content-Type", F.lit("application/http; msgtype=response")),
        _line("Content-Length", (F.length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit("\r\n"),
        http,
    )
    facts.join(firsts, "digest").select(
        F.encode(header, "UTF-8").alias("header"), "digest", (~revisit).alias("carries_payload")
    ).write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive back: one row per record, joined with its verified payload.

    Returns record (the exact bytes of the WARC record), the header fields
    record_type, page_id, url and refers_to (null unless a revisit), and
    payload_bytes and payload_digest, both taken from the stored payload
    itself. A payload that no longer matches its digest fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    checked = payloads.select(
        F.when(sound, F.col("digest")).otherwise(F.raise_error(F.lit("archive payload differs from its digest"))).alias("digest"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    text = F.decode("header", "UTF-8")
    end = F.encode(F.lit("\r\n\r\n"), "UTF-8")
    return (
        spark.read.parquet(f"{path}/records")
        .join(checked, "digest")
        .select(
            F.concat("header", F.when(F.col("carries_payload"), F.col("payload")).otherwise(F.encode(F.lit(""), "UTF-8")), end).alias("record"),
            _field(text, "WARC-Type", r"(\w+)").alias("record_type"),
            _page_of(text, "WARC-Record-ID").alias("page_id"),
            _field(text, "WARC-Target-URI", r"([^\r\n]*)").alias("url"),
            _page_of(text, "WARC-Refers-To").alias("refers_to"),
            "payload_bytes",
            "payload_digest",
        )
    )
