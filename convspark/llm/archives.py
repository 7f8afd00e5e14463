"""Web archives of pages: one WARC record a page, compressed with a dictionary that every file holds.

A file begins with a skippable Zstandard frame that holds the dictionary, built from the
records themselves. Each record is a Zstandard frame of its own, so records can be
read alone. Spark's text writer puts the files into the shared folder: its "line end" is
an empty skippable frame, which every Zstandard reader passes over, and its text reader finds the
frames again by it, in splits of large files too.
"""

from __future__ import annotations

import hashlib
import string
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convspark.llm.common import may_be_among, written

# an empty skippable frame; all its bytes are ASCII
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
_DICTIONARY = struct.pack("<I", 0x184D2A5D)
# characters of a URL that stay as they are
_SAFE = string.punctuation
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# what the dictionary is built from: so many records, cut to so many characters
SAMPLE_RECORDS = 1000
SAMPLE_CHARS = 16_384
DICTIONARY_BYTES = 112_640

# payloads below this size are always stored
LEAST_SHARED = 1000

_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"
_RECORD_FIELDS = pa.schema(
    [
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("html", pa.string()),
    ]
)


def _page(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    found = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return int(found) if found else None


def warc_record(date: str, page_id: int | None, url: str | None, html: str | None, digest: str, size: int, refers_to: int | None) -> bytes:
    """A response record with the page, or with ``refers_to`` a revisit record without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + (html or "").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _page(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=_SAFE),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else _PROFILE,
        "WARC-Refers-To": None if refers_to is None else _page(refers_to),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The fields of ``_RECORDS`` from a record; fails if a payload doesn't match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    digest, html = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    if fields["WARC-Type"] == "response":
        if len(payload) != size or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        html = payload.decode()
    return (
        _page_id(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"],
        _page_id(fields.get("WARC-Refers-To")), digest, size, html,
    )


def build_dictionary(samples: list[bytes]) -> bytes:
    """A Zstandard dictionary of records; where there are too few to train one, the last records themselves."""
    samples = [s.replace(SEPARATOR.encode(), b" ") for s in samples]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compress_record(record: bytes, compressor: zstandard.ZstdCompressor) -> bytes:
    """The record as one frame, or as several where one would hold the separator's bytes."""
    frame, separator = compressor.compress(record), SEPARATOR.encode()
    if separator not in frame:
        return frame
    middle = record.find(separator) + len(separator) // 2 if separator in record else len(record) // 2
    return compress_record(record[:middle], compressor) + compress_record(record[middle:], compressor)


def find_revisits(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``digest``, ``size`` and ``refers_to`` of pages whose payload an equal page with a larger id stores."""
    keys = written(pages.select("page_id", "url", "digest", "size").where(F.col("size") >= LEAST_SHARED), "payloads")
    groups = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    groups = written(groups, "shared-payloads")
    # no more than a thousand payloads can have a thousandth of the pages each; their pages needn't be brought together
    common = F.col("n") * 1000 >= keys.count()
    marked = keys.join(F.broadcast(groups.where(common).drop("n")), "digest", "left")
    rest = marked.where("refers_to is null").drop("refers_to").join(groups.where(~common).drop("n"), "digest")
    return marked.unionByName(rest).where("page_id < refers_to")


def write_archives(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record into archives in the new folder ``path``.

    The payload is the html in UTF-8, a null one being empty. Of pages with equal payloads of
    at least a thousand bytes, the one with the largest id is stored as a response, and the others become revisits of it;
    smaller payloads and pages without an id are always stored. Rows equal in id and payload are recorded alike. ``date`` is that of
    the records, by default now. Other columns are ignored. An empty table gives archives without records.
    """
    spark = pages.sparkSession
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"))
    pages = pages.select("*", F.sha1("html").alias("digest"), F.octet_length("html").cast("long").alias("size"))
    revisits = written(find_revisits(pages), "revisits")
    key = F.concat_ws(":", "page_id", "digest")
    suspected = may_be_among(revisits.select(key.alias("key")))(key)
    stored = pages.where(~suspected).unionByName(
        pages.where(suspected).join(revisits.select("page_id", "digest"), ["page_id", "digest"], "left_anti")
    )
    records = stored.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits.withColumn("html", F.lit(None).cast("string"))
    )
    chosen = [r["page_id"] for r in pages.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_RECORDS).collect()]
    sample = pages.where(F.col("page_id").isin(chosen)).withColumn("html", F.substring("html", 1, SAMPLE_CHARS)).limit(SAMPLE_RECORDS)
    dictionary = build_dictionary(
        [warc_record(when, r["page_id"], r["url"], r["html"], r["digest"], r["size"], None) for r in sample.collect()]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        frames = [_DICTIONARY + struct.pack("<I", len(dictionary)) + dictionary]
        for batch in batches:
            for page_id, url, text, digest, size, refers_to in zip(*(batch[c].to_pylist() for c in names)):
                frames.append(compress_record(warc_record(when, page_id, url, text, digest, size, refers_to), compressor))
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
                frames = []

    names = ["page_id", "url", "html", "digest", "size", "refers_to"]
    frames = records.select(*names).mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder that ``write_archives`` made.

    Returns page_id, url, record_type (response or revisit), refers_to (for a revisit, the page that holds its payload),
    payload_digest (SHA-1 in hex), payload_bytes and html (null for a revisit); the two figures are those of the whole
    payload. A response that doesn't match its digest fails the job.
    """
    frames = spark.read.option("lineSep", SEPARATOR).text(path).select(F.col("value").cast("binary").alias("frame"))
    leading = F.substring("frame", 1, 4) == F.lit(_DICTIONARY)
    first = frames.where(leading).first()  # at the head of every file
    dictionary = b"" if first is None else bytes(first["frame"])[8:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            found = []
            for frame in batch["frame"]:
                with reader.stream_reader(frame.as_buffer(), read_across_frames=True) as stream:
                    found.append(parse_record(stream.read()))
            if found:
                columns = [pa.array(values, field.type) for values, field in zip(zip(*found), _RECORD_FIELDS)]
                yield pa.RecordBatch.from_arrays(columns, schema=_RECORD_FIELDS)

    return frames.where(~leading).mapInArrow(run, _RECORDS)
