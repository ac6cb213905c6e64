"""Build each document's set of word shingles, sorted in a global order with the rarest first.

A shingle unique to one document can never match, so it counts towards the set size but is not
stored. Most documents share too few shingles to match any other, so no set is stored for them.

Tasks split their documents into batches called bundles. Each bundle requests each distinct shingle
from the shards only once, so very common shingles do not cause skew. The shards count document
frequencies and respond only for shared shingles. Each bundle then builds its sets from the responses.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tillstream.llm.arrays import (
    hash_rows,
    hash_windows,
    lengths_to_offsets,
    segment_ids,
    find_runs,
    span_indices,
)
from tillstream.llm.shards import (
    pack_by_shard,
    pack,
    hash_range_width,
    shard_count,
    unpack,
    unpack_blocks,
)
from tillstream.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    map_groups,
    split_batches,
)
from tillstream.llm.words import split_words

_BUNDLE_BYTES = 4 * 2**20
# A shared shingle's token has its log-frequency bucket in the high bits and a unique id below.
_NUMBER_BITS = 56
# Message kinds: shingle request or response, a bundle's documents, or its postings (doc indices).
_SHINGLES, _DOCUMENTS, _OWNERS = range(3)

_MESSAGES_SCHEMA = "shard int, bundle long, kind int, first long, block binary"
_MESSAGES_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "bundle": pa.int64(),
        "kind": pa.int32(),
        "first": pa.int64(),
        "block": pa.binary(),
    }
)


def build_shared_shingle_sets(
    texts: DataFrame, width: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return ``id``, set ``size``, ``key`` and ``tokens`` for each (``doc_id``, ``text``) row.

    ``tokens`` holds the shared shingles in ascending order. If the shared fraction of a set is below
    ``threshold``, its tokens are empty and its key is null. Sets with identical tokens and sizes
    match the same other sets. If they also match each other, such as pages that differ only in a
    serial number, they are treated as duplicates and get the same ``key``.
    """
    shards = shard_count(texts, shard_bytes) + 1
    # Sort so that a retried task produces identical bundles.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    requests = map_batches(
        sorted_texts, partial(_emit_shingle_requests, width, shards), _MESSAGES_SCHEMA
    )
    responses = map_groups(
        requests, ["shard"], partial(_resolve_shared_shingles, shards), _MESSAGES_SCHEMA
    )
    schema = "id long, size long, key binary, tokens array<long>"
    return map_groups(responses, ["bundle"], partial(_assemble_sets, threshold), schema)


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order and the shingle count per text.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = split_words(texts)
    padded_lengths = np.maximum(words.per_text, width) * (words.per_text > 0)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[span_indices(offsets[:-1], words.per_text)] = words.hashes
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    return (
        hash_windows(padded, width)[span_indices(offsets[:-1], shingle_counts)],
        shingle_counts,
    )


def _emit_shingle_requests(width: int, shards: int, batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for batch_index, batch in enumerate(split_batches(batches, _BUNDLE_BYTES)):
        hashes, shingle_counts = shingle_hashes(batch["text"], width)
        unique_hashes, ranks = np.unique(hashes, return_inverse=True)
        postings = np.sort(ranks << 32 | segment_ids(shingle_counts))
        postings = postings[find_runs(postings)[0]]
        doc_indices = postings & 0xFFFFFFFF
        offsets, counts = find_runs(postings >> 32)
        sizes = np.bincount(doc_indices, minlength=len(batch))

        bundle = {
            "bundle": partition_id << 32 | batch_index,
            "shard": hash((partition_id, batch_index)) % shards,
        }
        messages = [
            {
                **bundle,
                "kind": _DOCUMENTS,
                "block": pack([batch["doc_id"].to_numpy(), sizes]),
            },
            {**bundle, "kind": _OWNERS, "block": pack([doc_indices])},
        ]
        for shard, start, block in pack_by_shard(
            unique_hashes // hash_range_width(shards), [unique_hashes, counts]
        ):
            request = {
                "shard": shard,
                "kind": _SHINGLES,
                "first": offsets[start],
                "block": block,
            }
            messages.append(bundle | request)
        yield pa.RecordBatch.from_pylist(messages, _MESSAGES_ARROW_SCHEMA)


def _resolve_shared_shingles(shards: int, group: pa.Table) -> pa.Table:
    """Respond to each bundle with the postings offset, count and token of its shared shingles."""
    is_request = pc.equal(group["kind"], _SHINGLES)
    passthrough = group.filter(pc.invert(is_request)).to_pylist()
    requests = group.filter(is_request).to_pylist()
    if not requests:
        return pa.Table.from_pylist(passthrough, _MESSAGES_ARROW_SCHEMA)

    blocks = [unpack(request["block"]) for request in requests]
    hashes, counts = np.concatenate(blocks, axis=1)
    ranks = np.unique(hashes, return_inverse=True)[1]
    doc_freq = np.bincount(ranks, counts)
    shingle_ids = np.cumsum(doc_freq > 1) * shards + requests[0]["shard"]
    freq_buckets = (2 * np.log2(doc_freq + 0.25)).astype(np.int64)
    tokens = np.where(doc_freq > 1, freq_buckets << _NUMBER_BITS | shingle_ids, 0)[
        ranks
    ]

    responses = []
    block_ends = np.cumsum([block.shape[1] for block in blocks])
    for request, (_, counts), block_tokens in zip(
        requests, blocks, np.split(tokens, block_ends)
    ):
        if (shared := np.flatnonzero(block_tokens)).size:
            offsets = request["first"] + lengths_to_offsets(counts)[shared]
            responses.append(
                {
                    **request,
                    "block": pack([offsets, counts[shared], block_tokens[shared]]),
                }
            )
    return pa.Table.from_pylist(passthrough + responses, _MESSAGES_ARROW_SCHEMA)


def _assemble_sets(threshold: Fraction, group: pa.Table) -> pa.Table:
    def unpack_messages(kind: int, num_columns: int) -> np.ndarray:
        return unpack_blocks(
            group["block"].filter(pc.equal(group["kind"], kind)), num_columns
        )

    (ids, sizes), (doc_indices,) = unpack_messages(_DOCUMENTS, 2), unpack_messages(
        _OWNERS, 1
    )
    offsets, counts, tokens = unpack_messages(_SHINGLES, 3)
    order = np.argsort(tokens)
    doc_indices = doc_indices[span_indices(offsets[order], counts[order])]
    tokens = np.repeat(tokens[order], counts[order])

    lengths = np.bincount(doc_indices, minlength=len(ids))
    lengths[lengths * threshold.denominator < sizes * threshold.numerator] = 0
    keep_mask = lengths[doc_indices] > 0
    tokens = tokens[keep_mask][np.argsort(doc_indices[keep_mask], kind="stable")]
    can_deduplicate = (
        lengths * threshold.denominator >= (2 * sizes - lengths) * threshold.numerator
    )
    seeds = np.where(
        can_deduplicate, hash_rows([sizes]), hash_rows([sizes, ids])
    ).tolist()
    keys = [
        xxh3_128_digest(doc_tokens, seed) if doc_tokens.size else None
        for doc_tokens, seed in zip(np.split(tokens, np.cumsum(lengths)), seeds)
    ]
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "key": pa.array(keys, pa.binary()),
            "tokens": to_list_array(tokens, lengths),
        }
    )
