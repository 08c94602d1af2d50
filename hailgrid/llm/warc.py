"""Web archives in the Zstandard form of WARC, written and read by Spark.

An archive starts with a skippable frame that holds the dictionary; every
record is a Zstandard frame of its own, so a reader can start at any record.
Pages whose payload another page repeats are stored once: the page with the
largest id keeps the payload, the others are revisit records that refer to it.

The archives are written with Spark's text writer, which works on every file
system that Spark knows and commits whole tasks only.  Its line separator is set
to an empty skippable frame, which readers of the format pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hailgrid.session import work_dir

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
FRAME_SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode()
ARCHIVE_BYTES = 48 << 20
DICTIONARY_BYTES = 64 << 10
DICTIONARY_PAGES = 1000
CHUNK = 32 << 10

RECORDS = ("archive string, record_offset long, record_id string, record_type string, target_uri string, "
           "refers_to string, payload_digest string, payload_bytes long, payload binary, problem string")


def payload_digest(payload: bytes) -> str:
    """SHA-1 of the payload in base32, as archives carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(pages: DataFrame, sample: int = DICTIONARY_PAGES) -> bytes:
    """A compression dictionary from up to ``sample`` pages; none (no bytes) if they are too few or too alike."""
    texts = [r.html.encode() for r in pages.select(F.substring("html", 1, 1 << 14).alias("html"))
             .where("html <> ''").limit(sample).collect()]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, texts)) // 20), texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: the WARC header, then the HTTP header, then the payload unless it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    uri = quote(url, safe="".join(map(chr, range(33, 127)))) if url else f"urn:page:{page_id}"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {uri}", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def repeated_payloads(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, refers_to`` of every page whose payload a page with a larger id repeats."""
    keys = pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")) \
        .where(F.col("size") >= least_bytes)
    groups = keys.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")) \
        .where("pages > 1").drop("pages")
    return keys.join(groups, ["digest", "size"]).where("page_id < refers_to").select("page_id", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``page_id, url, html`` as archives of about ``archive_bytes`` of payload into a new ``folder``.

    A null html is an empty payload, a null url becomes ``urn:page:ID``; rows without page_id are left out.
    Repeated rows become repeated records.  Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).where("page_id IS NOT NULL")
    total = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    dictionary = train_dictionary(pages)
    # Both sides get the same partitions, so the join moves no page again.
    archives = 1 + total // archive_bytes
    records = pages.repartition(archives, "page_id") \
        .join(repeated_payloads(pages, least_revisit_bytes).repartition(archives, "page_id"), "page_id", "left") \
        .select("page_id", "url", "html", "refers_to")

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(level=6, dict_data=known, write_checksum=True).compress
        if dictionary:
            head = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
            yield pa.record_batch([pa.array([head], pa.binary())], ["frame"])
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            yield pa.record_batch([pa.array([compress(warc_record(i, url, html.encode(), refers, date))
                                             for i, url, html, refers in rows], pa.binary())], ["frame"])

    records.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")) \
        .write.option("lineSep", FRAME_SEPARATOR).text(folder)


def headers(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, fields by lower-case name, and what follows the empty line."""
    head, empty, rest = block.partition(b"\r\n\r\n")
    if not empty:
        raise ValueError("a header has no end")
    first, *lines = head.decode(errors="replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, rest


def read_record(record: bytes) -> dict:
    """The fields of one record; a ValueError says which header or length is wrong."""
    version, fields, rest = headers(record)
    if not version.startswith("WARC/1."):
        raise ValueError("no WARC version line")
    if missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]:
        raise ValueError(f"missing header {missing[0]}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, the header says {size}")
    found = {"record_id": fields["warc-record-id"], "record_type": fields["warc-type"],
             "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to"),
             "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
    if fields["warc-type"] in ("response", "revisit"):
        _, http, payload = headers(rest[:size])
        found["payload_bytes"] = int(http["content-length"])
        if fields["warc-type"] == "response":
            if len(payload) != found["payload_bytes"] or found["payload_digest"] not in (None, payload_digest(payload)):
                raise ValueError("the payload has another length or digest than its headers say")
            found["payload"] = payload
    else:
        found |= {"payload": rest[:size], "payload_bytes": size}
    return found


def archive_records(archive: str, content: bytes) -> Iterator[dict]:
    """Every record of an archive; a record that is not valid has its ``problem`` and no other fields.

    After a frame that cannot be decompressed, nothing more of that archive can be found.
    """
    view, at, dictionary = memoryview(content), 0, None
    while at < len(view):
        row = {"archive": archive, "record_offset": at}
        try:
            if len(view) - at < 8:
                raise ValueError("the archive ends inside a frame")
            magic, size = struct.unpack_from("<II", view, at)
            if magic in SKIPPABLE_MAGICS:
                if magic == DICTIONARY_MAGIC and at == 0:
                    dictionary = zstandard.ZstdCompressionDict(bytes(view[8:8 + size]))
                at += 8 + size
                continue
            frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
            parts = []
            while not frame.eof:
                if at >= len(view):
                    raise ValueError("the archive ends inside a frame")
                chunk = view[at:at + CHUNK]
                parts.append(frame.decompress(chunk))
                at += len(chunk) - len(frame.unused_data)
        except (zstandard.ZstdError, ValueError) as error:
            yield row | {"problem": str(error)}
            return
        try:
            yield row | read_record(b"".join(parts))
        except (ValueError, KeyError) as error:
            yield row | {"problem": str(error)}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, one task or more per archive; columns as in ``RECORDS``."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (field.split() for field in RECORDS.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for row in archive_records(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += row.get("payload_bytes") or 0
                    if size > ARCHIVE_BYTES // 8:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(records, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list what each record says of its page."""
    folder = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)

    def page(column: str):
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")

    return read_archives(spark, folder).select(
        F.when(F.col("problem").isNull(), page("record_id"))
        .otherwise(F.raise_error(F.concat_ws(" ", "archive", "record_offset", "problem")).cast("long")).alias("page_id"),
        "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
