"""Read and write a corpus's token ids as range-coded binary files, in ascending ``doc_id`` order.

A file contains a magic string followed by frames, each with a length, a CRC-32 and a body, all
little-endian. Each document index frame (id, id validity flag, token count) is followed by the
blocks of token ids for those documents; an empty frame ends the file. Every block can be decoded
independently. File names sort in document order, and the manifest lists the files and their sizes.
"""

import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.llm import files
from tillstream.llm.arrays import lengths_to_offsets
from tillstream.llm.pieces import (
    PieceCache,
    pretokenize,
    is_plain_byte_bpe,
    load_tokenizer,
)
from tillstream.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from tillstream.llm.tasks import (
    Batches,
    to_binary_array,
    to_bytes_and_offsets,
    select_id_and_text,
    map_batches,
    split_batches,
)
from tillstream.operators.ordered import running_sum, add_running_aggregates
from tillstream.sources.workspace import task_slots

_MAGIC = b"TOKENS\x00\x01"
_FRAME_HEADER = struct.Struct("<II")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_SLICE_BYTES = 5 * 2**20
_PIECES_PER_CALL = 128


def write_tokens(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and write to a new ``folder`` on shared storage.

    Returns the manifest: ``file``, ``n_documents``, ``n_tokens`` and ``n_bytes``. Null or empty
    text is encoded as ``end_id`` alone. Null ids sort first, and rows with duplicate ids are all
    written, ordered by text. Other columns are ignored, and empty input produces no data files.
    """
    folder = files.create_output_dir(documents.sparkSession, folder)
    partitioned = select_id_and_text(documents).repartitionByRange("doc_id")
    write_partition = partial(_write_file, folder, tokenizer_file, end_id)
    schema = "file string, n_documents long, n_tokens long, n_bytes long"
    manifest = map_batches(
        partitioned.sortWithinPartitions("doc_id", "text"), write_partition, schema
    )
    return files.commit_manifest(manifest, folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit values. A corrupt or truncated file fails the read.
    """
    token_counts = files.read_manifest(spark, folder).select("location", "n_tokens")
    end_offsets = add_running_aggregates(
        token_counts, [], ["location"], end=running_sum("n_tokens")
    )
    start_offsets = end_offsets.select(
        "location", (col("end") - col("n_tokens")).alias("start")
    )
    return map_batches(
        start_offsets.repartition(task_slots(spark)),
        _read_files,
        "doc_id long, start long, n_tokens long, ids binary",
    )


@lru_cache(1)
def _get_token_id_cache(tokenizer_file: str) -> PieceCache:
    """Return a cache that encodes pieces in batches and splits the ids by piece byte offsets."""
    tokenizer = load_tokenizer(tokenizer_file)
    lengths = {
        token_id: len(string) for string, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(added_token.content.encode())
    token_bytes = np.array(
        [lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)]
    )

    def encode(pieces: list[str]) -> pa.Array:
        ids = array("I")
        for chunk in batched(pieces, _PIECES_PER_CALL):
            (encoded,) = tokenizer.encode_batch_fast(
                [chunk], True, add_special_tokens=False
            )
            ids.extend(encoded.ids)
        ids = np.array(ids, "<u4")
        _, piece_offsets = to_bytes_and_offsets(pa.array(pieces, pa.string()))
        return to_binary_array(
            ids,
            4 * np.searchsorted(lengths_to_offsets(token_bytes[ids]), piece_offsets),
        )

    return PieceCache(encode)


def encode_texts(texts: pa.Array, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the token count of each text."""
    tokenizer = load_tokenizer(tokenizer_file)
    if not is_plain_byte_bpe(tokenizer):
        encoded = [
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.tolist()
        ]
        return np.fromiter(chain.from_iterable(encoded), "<u4"), np.array(
            [len(ids) for ids in encoded]
        )
    unique_pieces, piece_indices, pieces_per_text = pretokenize(texts)
    data, offsets = to_bytes_and_offsets(
        _get_token_id_cache(tokenizer_file).recall(unique_pieces).take(piece_indices)
    )
    return (
        np.frombuffer(data, "<u4"),
        np.diff(offsets[lengths_to_offsets(pieces_per_text)]) // 4,
    )


def _write_file(
    folder: str, tokenizer_file: str, end_id: int, batches: Batches
) -> Batches:
    slices = split_batches(batches, _SLICE_BYTES)
    if (first := next(slices, None)) is None:
        return
    entry = {
        "file": files.task_attempt_filename(".tokens"),
        "n_documents": 0,
        "n_tokens": 0,
    }
    with files.create_file(f"{folder}/{entry['file']}") as file:
        file.write(_MAGIC)
        for batch in chain([first], slices):
            ids, token_counts = encode_texts(batch["text"], tokenizer_file)
            ids = np.insert(ids, np.cumsum(token_counts), end_id)
            doc_index = np.empty(len(batch), _DOCUMENT_DTYPE)
            doc_index["doc_id"] = batch["doc_id"].fill_null(0)
            doc_index["has_id"] = batch["doc_id"].is_valid()
            doc_index["n_tokens"] = token_counts + 1
            _write_frame(file, zlib.compress(doc_index.tobytes(), 1))
            for block in np.array_split(ids, -(-len(ids) // BLOCK_IDS)):
                _write_frame(file, encode_block(block))
            entry["n_documents"] += len(batch)
            entry["n_tokens"] += len(ids)
        _write_frame(file, b"")
        entry["n_bytes"] = file.tell()
    yield pa.RecordBatch.from_pylist([entry])


def _write_frame(file: pa.NativeFile, body: bytes) -> None:
    file.write(_FRAME_HEADER.pack(len(body), zlib.crc32(body)) + body)


def _read_frames(location: str) -> Iterator[bytes]:
    with files.open_file(location) as file:
        if file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError(f"{location} is not a token file")
        while len(header := file.read(_FRAME_HEADER.size)) == _FRAME_HEADER.size:
            length, checksum = _FRAME_HEADER.unpack(header)
            if not length:
                return
            if zlib.crc32(body := file.read(length)) != checksum:
                break
            yield body
    raise ValueError(f"{location} is damaged or cut off")


def _read_files(batches: Batches) -> Batches:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start, frames = entry["start"], _read_frames(entry["location"])
        for frame in frames:
            doc_index = np.frombuffer(zlib.decompress(frame), _DOCUMENT_DTYPE)
            offsets = lengths_to_offsets(doc_index["n_tokens"])
            blocks = [
                decode_block(next(frames)) for _ in range(-(-offsets[-1] // BLOCK_IDS))
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_index["doc_id"].copy(), mask=~doc_index["has_id"]
                    ),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(np.concatenate(blocks), 4 * offsets),
                }
            )
            start += offsets[-1]
