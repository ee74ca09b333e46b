"""A content-addressed WARC archive: payloads stored once, exact record headers beside them.

Two tables make the archive.  ``payloads`` holds each distinct payload under its
SHA-256; ``headers`` holds every record's header block, byte for byte, with that
digest.  Joining them gives the original records back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermend.llm.common import small_side, store, with_row_id

# Equal payloads from this size on are answered by a revisit record.
REVISIT_BYTES = 1_000
HEADER_END = "\r\n\r\n"


@dataclass
class Archive:
    headers: DataFrame
    payloads: DataFrame


def header_block(kind: Column, page: Column, url: Column, date: str) -> Column:
    """A WARC/1.1 header block; the length is that of the block that follows it."""
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest"))
    revisit = F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))
    length = F.when(kind == "revisit", F.lit(0)).otherwise(F.col("payload_bytes"))
    fields = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
              F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">")),
              F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace(F.coalesce(url, F.lit("")), r"\s", "%20")),
              F.lit(f"WARC-Date: {date}"), F.lit("Content-Type: text/html; charset=utf-8"),
              F.concat(digest, F.coalesce(revisit, F.lit(""))),
              F.concat(F.lit("Content-Length: "), length.cast("string"))]
    return F.encode(F.concat(F.concat_ws("\r\n", *fields), F.lit(HEADER_END)), "UTF-8")


def write_archive(pages: DataFrame, date: str = "1970-01-01T00:00:00Z",
                  revisit_bytes: int = REVISIT_BYTES) -> Archive:
    """Archive every row of ``pages (page_id, url, html)``, a table read from files.

    Of rows with equal payloads of at least ``revisit_bytes`` bytes the one with
    the largest page_id is the response and the others revisit it; smaller ones
    are all responses.  A null html is an empty payload, a null url an empty one,
    and a null page_id counts as the smallest.  Other columns are ignored.
    """
    rows = with_row_id(pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.encode(
        F.coalesce("html", F.lit("")), "UTF-8").alias("payload")))
    digests = store(rows.select(
        "row_id", "page_id", "url", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), F.sha2("payload", 256).alias("digest")), "archive-digests")
    keepers = digests.groupBy("digest").agg(F.max(F.struct("page_id", "row_id")).alias("keeper"))
    judged = digests.join(keepers, "digest").withColumn("held", F.col("row_id") == F.col("keeper.row_id"))
    revisit = (F.col("payload_bytes") >= revisit_bytes) & ~F.col("held")
    judged = judged.withColumn("refers_to", F.when(revisit, F.col("keeper.page_id"))).withColumn(
        "record_type", F.when(revisit, "revisit").otherwise("response"))
    headers = store(judged.select("row_id", "held", "digest", header_block(
        F.col("record_type"), F.col("page_id"), F.col("url"), date).alias("header")), "archive-headers")
    copies = small_side(store(headers.where("NOT held").select("row_id"), "archive-copies"))
    payloads = store(rows.join(copies, "row_id", "left_anti").select(
        F.sha2("payload", 256).alias("digest"), "payload"), "archive-payloads")
    return Archive(headers.drop("row_id", "held"), payloads)


def header_field(name: str, value: str) -> Column:
    """What the group in the pattern ``value`` matches in the header field ``name``; null without a match."""
    return F.nullif(F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: {value}\r\n", 1), F.lit(""))


def read_archive(archive: Archive) -> DataFrame:
    """Every record with its header block and full payload, the payload checked against its digest.

    page_id, record_type and refers_to are read from the header block.
    """
    checked = archive.payloads.select("digest", F.when(
        F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.lit("a payload differs from its digest"))).alias("payload"))
    page = r"<urn:page:(-?\d+)>"
    return archive.headers.join(checked, "digest").select(
        "*", header_field("WARC-Record-ID", page).cast("long").alias("page_id"),
        header_field("WARC-Type", r"(\w+)").alias("record_type"),
        header_field("WARC-Refers-To", page).cast("long").alias("refers_to"))


def warc_record(header: Column, record_type: Column, payload: Column) -> Column:
    """The record as it stands in a WARC file; a revisit carries no payload of its own."""
    body = F.when(record_type == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header, body, F.lit(HEADER_END.encode()))
