"""Web archives (WARC 1.1) in Zstandard files with their own dictionaries.

Each file begins with a skippable frame that holds a dictionary built from the file's
first records; every record is then compressed by itself, so that one can be read without
the others. Of equal payloads only the one with the largest id is stored; the others refer
to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.sources.io import delete_at_exit, scratch_location, store_scratch

#: Bytes of records that a file's dictionary is built from, and its largest size.
SAMPLE_BYTES = 2_000_000
DICTIONARY_BYTES = 65_536
#: Frames in a file at most, its dictionary's included, as a reader takes in a whole file at once.
FILE_FRAMES = 10_000
#: The skippable frame that holds a dictionary, and an empty one that ends each record.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_END = "P*M\x18\0\0\0\0"

_RESPONSE, _REVISIT = "response", "revisit"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(number: int, url: str | None, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """One record; a revisit keeps the payload's length and digest, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{number}")
    fields = {
        "WARC-Type": _RESPONSE if refers_to is None else _REVISIT,
        "WARC-Record-ID": f"<urn:page:{number}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """The dictionary's frame, then a frame for each record. Too few records to build one from serve as it themselves."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not sample:
        return
    try:
        dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), sample, k=512, d=8)
    except zstandard.ZstdError:
        start = b"".join(sample)[:DICTIONARY_BYTES]
        dictionary = zstandard.ZstdCompressionDict(start, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for record in itertools.chain(sample, records):
        yield compressor.compress(record)


def read_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a file."""
    dictionary = None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        end = 8 + struct.unpack_from("<I", data, 4)[0]
        dictionary = zstandard.ZstdCompressionDict(data[8:end])
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    stream = io.BufferedReader(decompressor.stream_reader(io.BytesIO(data), read_across_frames=True))
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError("not a web archive")
        fields = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[name] = value
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, block


def write_archives(df: DataFrame, id_column: str, url_column: str, text_column: str, least_bytes: int, path: str) -> None:
    """Archive every row in the new folder ``path``: its text in UTF-8 as the payload, NULL as an empty one.

    Among equal payloads of at least ``least_bytes`` bytes, the row with the largest
    integer id holds the payload and the others refer to it. A repeated row gets a record
    each time.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(text_column), F.lit(""))
    rows = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(url_column).alias("url"), payload.alias("text"))
    digests = store_scratch(
        rows.where(F.octet_length("text") >= least_bytes).select("id", F.sha1("text").alias("digest")), "payload-digests"
    )
    latest = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("first"))
    latest = latest.where("first < refers_to").drop("first")
    revisits = store_scratch(digests.join(latest, "digest").where("id < refers_to").select("id", "refers_to").distinct(), "revisits")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_record(number.as_py(), url.as_py(), text.as_py().encode("utf-8", "replace"), date, refers_to.as_py())
            for batch in batches
            for number, url, text, refers_to in zip(*batch.columns, strict=True)
        )
        files = (itertools.chain([first], itertools.islice(records, FILE_FRAMES - 2)) for first in records)
        frames = itertools.chain.from_iterable(map(compress_records, files))
        while some := list(itertools.islice(frames, 500)):
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.binary())], ["frame"])

    frames = rows.join(revisits, "id", "left").select("id", "url", "text", "refers_to").mapInArrow(archive, "frame binary")
    writer = frames.select(F.col("frame").cast("string")).write.option("maxRecordsPerFile", FILE_FRAMES)
    writer.option("lineSep", RECORD_END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(id, url, payload_bytes, payload_digest, record_type, refers_to) of every record.

    Length and digest of a stored payload are taken from the payload itself.
    """

    def number(urn: str | None) -> int | None:
        return None if urn is None else int(urn[len("<urn:page:") : -1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    stored = fields["WARC-Type"] == _RESPONSE
                    length = len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = payload_digest(payload) if stored else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((
                        number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], length, digest,
                        fields["WARC-Type"], number(fields.get("WARC-Refers-To")),
                    ))
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        read,
        "id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint",
    )


def archived_pages_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive every web page and list the records as read back from the files, which last as long as the session."""
    path = scratch_location(spark, "web-archive")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), "page_id", "url", "html", 0, path)
    delete_at_exit(spark, path)
    return read_archives(spark, path).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
