"""Read and write web pages as WARC 1.1 archives, compressed per record with Zstandard.

Files follow the IIPC's ``.warc.zst`` layout: a skippable frame that holds a shared dictionary, then
one frame per record. The dictionary captures content common to many pages, while still allowing
random access to any record by offset. The folder's manifest lists the files.
"""

import base64
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha1,
    substring,
    unhex,
    when,
)

from tillstream.llm import files
from tillstream.llm.tasks import Batches, map_batches
from tillstream.operators.joins import lookup
from tillstream.sources.workspace import materialize_to_parquet, task_slots

# Defined by the WARC and WARC-Zstandard specifications.
_DICTIONARY_MAGIC = 0x184D2A5D
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="

_SKIPPABLE_FRAME = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 110 * 2**10
_SAMPLE_BYTES = 16 * 2**10
_READ_BYTES = 16 * 2**10
_BATCH_BYTES = 8 * 2**20

_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)
_RECORD_SPARK_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, file string, offset long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    max_sample_records: int = 2000,
    level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record per ``page_id``, ``url``, ``html`` row to a new ``folder`` on shared storage.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets
    the response record and the others get revisit records. The dictionary is trained on at most
    ``max_sample_records`` records, and is omitted if there are too few to train it. Returns the
    manifest: ``file``, ``n_records``, ``n_bytes``.

    Null html becomes an empty payload. A null or empty url becomes ``about:blank``, and invalid URI
    characters are percent-encoded. Null ids sort first. Rows with the same id and payload are all
    written and share a record id. Other columns are ignored; empty input produces no archives.
    """
    folder = files.create_output_dir(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string").cast("binary").alias("url"),
        payload.alias("payload"),
        unhex(sha1(payload)).alias("digest"),
    )
    dictionary = _build_dictionary(payloads, date, max_sample_records, level)
    write_partition = partial(_write_file, folder, dictionary, level, date)
    schema = "file string, n_records long, n_bytes long"
    manifest = map_batches(
        _add_revisit_references(payloads, min_revisit_bytes), write_partition, schema
    )
    return files.commit_manifest(manifest, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every page record in a folder, along with its ``file`` and ``offset``.

    A revisit record has a null ``payload``, but includes the payload's size and digest and the
    original page's id in ``refers_to``. A corrupt or truncated file fails the read.
    """
    manifest = files.read_manifest(spark, folder).repartition(task_slots(spark))
    return map_batches(manifest, _read_files, _RECORD_SPARK_SCHEMA)


def read_record(location: str, offset: int) -> dict:
    """Read the record that starts at ``offset`` in an archive."""
    filesystem, path = files.resolve_filesystem(location)
    with filesystem.open_input_file(path) as file:
        decompressor = _read_dictionary(file)
        file.seek(offset)
        return _parse_record(next(_read_frames(file, decompressor))[1])


def _add_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` struct with the id and url of the page that each revisit refers to."""
    duplicate_digests = (
        pages.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            count("*").alias("pages"),
        )
        .filter("pages > 1")
    )
    joined = lookup(
        pages, materialize_to_parquet(duplicate_digests.drop("pages")), "digest"
    )
    is_original = col("page_id").eqNullSafe(col("original.page_id"))
    return joined.withColumn("original", when(~is_original, col("original")))


def _build_dictionary(
    pages: DataFrame, date: str, max_sample_records: int, level: int
) -> bytes:
    fraction = min(max_sample_records / max(pages.count(), 1), 1.0)
    payload_prefix = substring("payload", 1, _SAMPLE_BYTES)
    sample = pages.sample(fraction, seed=0).withColumn("payload", payload_prefix)
    records = [
        _build_page_record(page.asDict(), date)
        for page in sample.take(max_sample_records)
    ]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, records, k=1024, d=8, level=level
        )
    except zstandard.ZstdError:
        return b""
    return dictionary.as_bytes()


def _record(fields: dict[str, object], block: bytes) -> bytes:
    headers = {**fields, "Content-Length": len(block)}.items()
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_target_uri(page: dict) -> str:
    return quote(page["url"] or b"about:blank", _URI_SAFE_CHARACTERS)


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original = page.get("original")
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Record-ID": _make_record_id(f"{page['page_id']}/{digest.hex()}"),
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    http_headers = http_headers % len(payload) + _BLANK_LINE
    if not original:
        return _record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(f"{original['page_id']}/{digest.hex()}"),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return _record(fields | revisit_fields, http_headers)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
        "WARC-Record-ID": _make_record_id(filename),
        "WARC-Filename": filename,
    }
    return _record(fields, b"software: tillstream\r\nformat: WARC File Format 1.1\r\n")


def _write_file(
    folder: str, dictionary: bytes, level: int, date: str, batches: Batches
) -> Batches:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first := next(pages, None)) is None:
        return
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compress = zstandard.ZstdCompressor(
        level, dict_data=zstd_dict, write_checksum=True
    ).compress
    entry = {"file": files.task_attempt_filename(".warc.zst"), "n_records": 0}
    with files.create_file(f"{folder}/{entry['file']}") as file:
        if dictionary:
            file.write(
                _SKIPPABLE_FRAME.pack(_DICTIONARY_MAGIC, len(dictionary)) + dictionary
            )
        file.write(compress(_build_warcinfo_record(entry["file"], date)))
        for page in chain([first], pages):
            file.write(compress(_build_page_record(page, date)))
            entry["n_records"] += 1
        entry["n_bytes"] = file.tell()
    yield pa.RecordBatch.from_pylist([entry])


def _read_dictionary(file: pa.NativeFile) -> zstandard.ZstdDecompressor:
    """Return a decompressor for the file, leaving the file positioned at its first record."""
    magic, length = _SKIPPABLE_FRAME.unpack(file.read(_SKIPPABLE_FRAME.size))
    if magic != _DICTIONARY_MAGIC:
        file.seek(0)
        return zstandard.ZstdDecompressor()
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(file.read(length)))


def _read_frames(
    file: pa.NativeFile, decompressor: zstandard.ZstdDecompressor
) -> Iterator[tuple[int, bytes]]:
    """Yield each frame's offset and decompressed content, starting at the current position."""
    buffer = b""
    while buffer := buffer or file.read(_READ_BYTES):
        offset = file.tell() - len(buffer)
        decoder = decompressor.decompressobj()
        parts = [decoder.decompress(buffer)]
        while not decoder.eof:
            if not (chunk := file.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut off")
            parts.append(decoder.decompress(chunk))
        buffer = decoder.unused_data
        yield offset, b"".join(parts)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    headers, _, body = message.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in headers.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(record: bytes) -> dict:
    fields, body = _split_headers(record)
    record_type = fields["WARC-Type"]
    if record_type == "warcinfo":
        return {"record_type": record_type}
    http_headers, payload = _split_headers(body[: int(fields["Content-Length"])])
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": record_type,
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": payload if record_type == "response" else None,
    }


def _read_files(batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        filesystem, path = files.resolve_filesystem(entry["location"])
        with filesystem.open_input_file(path) as file:
            if file.size() != entry["n_bytes"]:
                raise ValueError(
                    f"{path} does not have the size that its manifest gives"
                )
            rows, batch_bytes = [], 0
            for offset, record in _read_frames(file, _read_dictionary(file)):
                if (row := _parse_record(record))["record_type"] != "warcinfo":
                    rows.append({**row, "file": entry["file"], "offset": offset})
                if (batch_bytes := batch_bytes + len(record)) > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                    rows, batch_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
