"""WARC archives: write web pages as records and read them back whole.

Payloads go out as HTTP responses in chunked transfer framing.  A record that
is longer than a segment is cut: the first part stays with the record, the
others follow as continuation records.  Reading groups the continuation
records by the id of the record that they go on with, orders them by segment
number, checks the total length and undoes the chunked framing.  Pages with a
payload that another page has as well are revisits of that page.

Archives are written and read through Spark, so any store that it can reach
will do.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import checkpointed, table, text_or_empty
from ledgerline.llm.exact_dedup import filter_size, possibly_repeated, repeated_positions
from ledgerline.plans.workspace import run_folder

#: Payloads of fewer bytes are always written out.
REVISIT_BYTES = 1000
#: Longest block of a record.
SEGMENT_BYTES = 32 * 1024
#: Payload bytes in a chunk.
CHUNK_BYTES = 8 * 1024
#: Records in an archive file; with the longest block this bounds its size.
RECORDS_PER_FILE = 8_000

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "record_id string, record_type string, target_uri string, refers_to string"


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) < size:
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 2 + size + 2


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """A record, without the last line feed of the two empty lines that end it."""
    head = "".join(f"{name}: {value}\r\n" for name, value in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r"


def page_records(record_id: str, url: str, payload: bytes, refers_to: str | None) -> list[bytes]:
    """The records of one page: a revisit, or a response and its continuations."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = {
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        more = {"WARC-Type": "revisit", "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
        return [_record(more | fields, HTTP_HEAD + b"\r\n")]
    block = HTTP_HEAD + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    fields = {"WARC-Type": "response"} | fields
    if len(block) <= SEGMENT_BYTES:
        return [_record(fields, block)]
    parts = [block[at : at + SEGMENT_BYTES] for at in range(0, len(block), SEGMENT_BYTES)]
    records = [_record(fields | {"WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        more = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{record_id}:{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Segment-Origin-ID": f"<{record_id}>",
            "WARC-Segment-Number": number,
        }
        if number == len(parts):
            more["WARC-Segment-Total-Length"] = len(block)
        records.append(_record(more, part))
    return records


def write_pages(
    pages: DataFrame, path: str, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> None:
    """Write a record for each page to gzipped archives in the folder ``path``, which must not exist.

    The payload is the HTML in UTF-8, empty if null.  Of pages with equal
    payloads of ``REVISIT_BYTES`` or more, that with the largest id is written
    out and the others refer to it.  The record id holds the page's id.  Rows
    that repeat an id and payload are written alike.
    """
    payload = text_or_empty(html_column).cast("binary")
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(url_column), F.lit("")).alias("url"),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
        (F.octet_length(payload) >= REVISIT_BYTES).alias("long"),
    )
    # Payloads without a copy are written where they are; only the others shuffle.
    bits = filter_size(pages.count())
    copied = F.col("long") & possibly_repeated(repeated_positions(rows.filter("long"), "digest", bits), F.col("digest"), bits)
    last = rows.filter(copied).groupBy("digest").agg(F.max("id").alias("last")).withColumnRenamed("digest", "of")
    shared = rows.filter(copied).join(checkpointed(last), F.col("digest") == F.col("of")).drop("of")
    named = (
        rows.filter(~copied)
        .withColumn("last", F.col("id"))
        .unionByName(shared)
        .select(
            F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("id").cast("string"), F.lit("")), "digest").alias("record_id"),
            "url",
            "payload",
            F.when(~F.col("id").eqNullSafe(F.col("last")), F.concat_ws(":", F.lit("urn:page"), F.col("last").cast("string"), "digest")).alias(
                "refers_to"
            ),
        )
    )

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                pages_of = zip(part["record_id"], part["url"], part["payload"], part["refers_to"])
                yield pd.DataFrame({"record": [r for i, u, p, to in pages_of for r in page_records(i, u, bytes(p), to or None)]})

    # A text file gets the bytes as they are and a line feed after each record, which completes it.
    lines = named.mapInPandas(records, "record binary").select(F.col("record").cast("string").alias("value"))
    lines.write.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The fields, by lower-case name, and the block of each record of an archive."""
    at = 0
    while data.startswith((b"\r\n", b"\n"), at):
        at += 1 + data.startswith(b"\r\n", at)
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if not data.startswith(b"WARC/", at) or end < 0:
            raise ValueError(f"no record at byte {at}")
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start, size = end + 4, int(fields["content-length"])
        if start + size > len(data):
            raise ValueError(f"the record at byte {at} is cut short")
        yield fields, data[start : start + size]
        at = start + size
        while data.startswith((b"\r\n", b"\n"), at):
            at += 1 + data.startswith(b"\r\n", at)


def unzipped(data: bytes) -> bytes:
    """The content of an archive file, whether it is one gzip member, one per record, or plain."""
    parts = []
    while data.startswith(b"\x1f\x8b"):
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data) + member.flush())
        data = member.unused_data
    return b"".join(parts) + data


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in the archives of a folder, with their payloads.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to`` (of
    revisits, whose payload is null) and ``payload``.  A record whose segments
    don't add up to the stated length is an error.  Files are read whole, one
    at a time.
    """

    def unquoted(value: str | None) -> str | None:
        return None if value is None else value.strip("<>")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in parse_records(unzipped(bytes(content))):
                    kind, segment = fields["warc-type"], fields.get("warc-segment-number")
                    if kind not in ("response", "revisit", "continuation"):
                        continue
                    total = fields.get("warc-segment-total-length")
                    whole = kind == "response" and segment is None
                    rows.append(
                        (
                            unquoted(fields.get("warc-segment-origin-id", fields["warc-record-id"])),
                            kind,
                            fields.get("warc-target-uri"),
                            unquoted(fields.get("warc-refers-to")),
                            http_payload(block) if whole else None,
                            None if segment is None else int(segment),
                            None if total is None else int(total),
                            None if segment is None else block,
                        )
                    )
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            payloads = []
            for record_id, parts in zip(batch["record_id"], batch["parts"]):
                by_number = {part["segment"]: part for part in parts}
                block = b"".join(bytes(by_number[number]["block"]) for number in sorted(by_number))
                total = next((p["total"] for p in by_number.values() if p["total"] is not None), None)
                if sorted(by_number) != list(range(1, len(by_number) + 1)) or total != len(block):
                    raise ValueError(f"the segments of {record_id} don't add up to its length of {total}")
                payloads.append(http_payload(block))
            yield batch.drop(columns="parts").assign(payload=payloads)

    names = ["record_id", "record_type", "target_uri", "refers_to", "payload", "segment", "total", "block"]
    files = spark.read.format("binaryFile").load(path).select("content")
    records = files.mapInPandas(read, f"{RECORD}, payload binary, segment int, total long, block binary")
    segmented = (
        records.filter("segment is not null")
        .groupBy("record_id")
        .agg(
            F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
            F.max("target_uri").alias("target_uri"),
            F.max("refers_to").alias("refers_to"),
            F.count_if(F.col("segment") == 1).alias("times"),
            F.collect_list(F.struct("segment", "total", "block")).alias("parts"),
        )
    )
    joined = segmented.mapInPandas(assemble, f"{RECORD}, times long, payload binary")
    each = joined.withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).drop("time", "times")
    return records.filter("segment is null").select(each.columns).unionByName(each)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to archives and read back: size and digest of each payload, and what revisits refer to."""
    path = run_folder(spark, "archives")
    write_pages(table(spark, folder, "pages"), path)
    measured = checkpointed(
        read_responses(spark, path).select(
            "record_id",
            "record_type",
            "refers_to",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )
    )
    responses = measured.filter("record_type = 'response'")
    originals = responses.select(F.col("record_id").alias("original"), "payload_bytes", "payload_digest").distinct()
    revisits = (
        measured.filter("record_type = 'revisit'")
        .drop("payload_bytes", "payload_digest")
        .join(checkpointed(originals), F.col("refers_to") == F.col("original"), "left")
        .drop("original")
    )

    def page_of(record: str) -> Column:
        return F.split(record, ":")[2].try_cast("long")

    return responses.unionByName(revisits).select(
        page_of("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_of("refers_to").alias("refers_to"),
    )
