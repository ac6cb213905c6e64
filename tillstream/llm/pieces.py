"""Pre-tokenize texts at boundaries where a byte-level BPE tokenizer is guaranteed to split.

No token spans such a boundary, so a text's tokens are the concatenation of its pieces' tokens.
Pieces repeat frequently, so each worker tokenizes a distinct piece once and caches the result.
"""

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tillstream.llm.files import open_file
from tillstream.llm.tasks import to_binary_array, to_bytes_and_offsets
from tillstream.llm.words import is_space

_PUNCTUATION = ".,;:!?"
_CACHE_BYTES = 48 * 2**20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


@cache
def load_tokenizer(location: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    # Disable tokenizer parallelism, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    with open_file(location) as file:
        tokenizer = Tokenizer.from_buffer(file.read())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE with the default regex and no tokens that span piece boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    boundary_chars = set(_PUNCTUATION + " \t\n\v\f\r")
    return (
        isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or boundary_chars & set(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts; return the distinct pieces, dictionary indices and piece count per text.

    Splits occur before whitespace that follows non-whitespace, before punctuation that follows a
    letter, and after a single newline that precedes a letter. Ambiguous boundaries are skipped,
    which does not affect the resulting tokens.
    """
    data, offsets = to_bytes_and_offsets(texts)
    padded = np.frombuffer(bytes(3) + data + bytes(1), np.uint8)
    prev3, prev2, prev1, current = (
        padded[shift : shift + len(data) + 1] for shift in range(4)
    )

    # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    after_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    # Every character with lead byte C3 is a letter, except the multiplication and division signs.
    after_letter = _is_letter(prev1) | (
        (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
    )
    is_punctuation = np.logical_or.reduce(
        [current == byte for byte in _PUNCTUATION.encode()]
    )
    is_boundary = (after_non_space & is_space(current)) | (
        after_letter & is_punctuation
    )
    is_boundary[1:] |= is_boundary[:-1] & (prev1[1:] == 0x0A) & _is_letter(current[1:])
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary)
    pieces = to_binary_array(data, boundaries).dictionary_encode()
    pieces_per_text = np.diff(np.searchsorted(boundaries, offsets))
    return pieces.dictionary, pieces.indices.to_numpy(), pieces_per_text


def _is_letter(codes: np.ndarray) -> np.ndarray:
    lowercase = codes | 0x20
    return (lowercase >= ord("a")) & (lowercase <= ord("z"))


class PieceCache:
    """A size-bounded cache of per-piece results, computed on first use.

    When full, it evicts the newest half of its entries, since frequent pieces tend to arrive first.
    """

    def __init__(self, compute_fn: Callable[[list[str]], pa.Array]) -> None:
        self._work_out = compute_fn
        self._pieces = pa.array([], pa.binary())
        self._answers = compute_fn([])

    def recall(self, pieces: pa.Array) -> pa.Array:
        """Return the result for each piece, computing cache misses. ``pieces`` must be distinct."""
        query_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))

        new_pieces = pieces.take(misses)
        results = pa.concat_arrays(
            [self._answers, self._work_out(new_pieces.cast(pa.string()).tolist())]
        )
        self._pieces, self._answers = (
            pa.concat_arrays([self._pieces, new_pieces]),
            results,
        )
        while self._pieces.nbytes + self._answers.nbytes > _CACHE_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._answers = self._pieces[:half], self._answers[:half]
        return results.take(cache_indices)
