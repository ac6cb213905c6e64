"""Exact token counting that skips BPE merges for pre-tokens known to encode to a single token.

Vocabulary membership does not guarantee this, since some entries may be unreachable through the
merges. Each entry is therefore tokenized once, before any text is read.
"""

from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from tillstream.llm.arrays import segment_sums
from tillstream.llm.pieces import (
    PieceCache,
    pretokenize,
    is_plain_byte_bpe,
    load_tokenizer,
)
from tillstream.llm.tasks import Batches, select_id_and_text, map_batches, split_batches

_SLICE_BYTES = 4 * 2**20


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as exactly one token."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    tokenize = tokenizer.model.tokenize
    return frozenset(string for string in vocabulary if len(tokenize(string)) == 1)


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full text, without a shuffle.

    ``tokenizer_file`` must be a byte-level BPE tokenizer that every executor can read. No BOS or
    EOS token is added, and a special token in the text counts as one token. Null text is treated as
    empty and has no tokens. Each input row produces one output row, including null and duplicate
    ids; other columns are ignored.
    """
    tokenizer = load_tokenizer(tokenizer_file)
    if not is_plain_byte_bpe(tokenizer):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    texts = select_id_and_text(documents).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    count_partition = partial(
        _count_tokens_in_batches, tokenizer_file, find_single_token_strings(tokenizer)
    )
    return map_batches(
        texts, count_partition, "doc_id long, n_bytes long, n_tokens long"
    )


@lru_cache(1)
def _get_token_count_cache(tokenizer_file: str, proven: frozenset[str]) -> PieceCache:
    tokenizer = load_tokenizer(tokenizer_file)
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    tokenize = tokenizer.model.tokenize

    def count_piece_tokens(piece: str) -> int:
        if any(token in piece for token in special_tokens):
            return len(tokenizer.encode(piece, add_special_tokens=False))
        return sum(
            1 if string in proven else len(tokenize(string))
            for string, _ in split(piece)
        )

    return PieceCache(
        lambda pieces: pa.array(map(count_piece_tokens, pieces), pa.int64())
    )


def _count_tokens_in_batches(
    tokenizer_file: str, proven: frozenset[str], batches: Batches
) -> Batches:
    count_cache = _get_token_count_cache(tokenizer_file, proven)
    for batch in split_batches(batches, _SLICE_BYTES):
        unique_pieces, piece_indices, pieces_per_text = pretokenize(batch["text"])
        counts = count_cache.recall(unique_pieces).to_numpy()
        n_tokens = pa.array(segment_sums(counts[piece_indices], pieces_per_text))
        yield batch.drop_columns("text").append_column("n_tokens", n_tokens)
