"""Test token counts and token files against the tokenizer library's encoding of whole texts."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.parallel import side_by_side
from tillstream.llm.pieces import load_tokenizer, tokenizer_path
from tillstream.llm.range_coder import BLOCK_IDS, decode_block, encode_block
from tillstream.llm.token_counts import count_tokens, find_single_token_strings
from tillstream.llm.token_files import encode_texts, read_tokens, write_tokens

FRAGMENTS = [
    *"aZ7é×÷ß数😀.,!?:;'-_<|\x00\x1c",
    *" \t\n\r\v\f\x85\xa0 ᠎ ​   　",
    *["'s", "'ll", "  ", "\n\n", " the", "...", "<|endoftext|>", "é"],
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return tokenizer_path("byte_bpe_50k.json")


def reference_token_ids(tokenizer_file, text):
    return (
        load_tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False).ids
    )


def texts():
    rng = random.Random(6)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    return [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        generate_text(rng, 30_000),
        "z" * 5000,
        " " * 5000,
    ]


@side_by_side
def test_token_counts_match_reference_tokenizer(spark, tokenizer_file):
    rows = [*enumerate(texts()), (None, "no id"), (3, "one")]
    counts_df = count_tokens(
        documents(spark, rows, "n_tokens", "n_bytes"), tokenizer_file
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(tokenizer_file, text)),
        )
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(documents(spark, []), tokenizer_file).isEmpty()


@side_by_side
def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(
    spark, output
):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(output)
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    counts_df = count_tokens(documents(spark, [(1, "abc"), (2, "ab")]), output)
    assert sorted(counts_df.collect()) == [(1, 3, 2), (2, 2, 1)]


def test_non_byte_level_tokenizer_encodes_whole_texts_but_is_rejected_by_count_tokens(
    spark,
):
    word_tokenizer_file = tokenizer_path("word_bpe_49k.json")
    text = "Mixed  Case, twice."
    assert encode_texts(pa.array([text]), word_tokenizer_file)[
        0
    ].tolist() == reference_token_ids(word_tokenizer_file, text)
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_tokenizer_file)


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_splitting_text_preserves_token_ids(tokenizer_file, text):
    ids, token_counts = encode_texts(pa.array([text, text]), tokenizer_file)
    assert ids.tolist() == 2 * reference_token_ids(tokenizer_file, text)
    assert token_counts[0] == token_counts[1]


@side_by_side
def test_token_files_match_reference_ids_in_doc_id_order(
    spread_spark, tokenizer_file, output
):
    rows = [
        (None, "no id"),
        (-7, "a tie"),
        (-7, "b tie"),
        (-7, "b tie"),
        *enumerate(texts()),
    ]
    manifest_df = write_tokens(
        documents(spread_spark, rows, "file", "start"), output, tokenizer_file
    )
    # An orphaned file from a failed task is not in the manifest, so it is never read.
    Path(output, "part-00000000-lost.tokens").write_bytes(b"half")
    expected, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(tokenizer_file, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
    assert read_tokens(spread_spark, output).orderBy("start").collect() == expected
    assert manifest_df.count() > 1


@side_by_side
def test_document_can_span_blocks_and_corrupt_file_fails_on_read(
    spark, tokenizer_file, output
):
    write_tokens(
        documents(spark, [(1, " to and fro" * 400_000)]),
        output,
        tokenizer_file,
        end_id=9,
    )
    ids = np.frombuffer(read_tokens(spark, output).first().ids, "<u4")
    assert len(ids) > BLOCK_IDS
    assert ids.tolist() == [
        *reference_token_ids(tokenizer_file, " to and fro") * 400_000,
        9,
    ]
    (file,) = Path(output).glob("*.tokens")
    content = file.read_bytes()
    for corrupted in (
        content[:-8],
        content[:500] + bytes([content[500] ^ 1]) + content[501:],
    ):
        file.write_bytes(corrupted)
        with pytest.raises(PythonException, match="damaged or cut off"):
            read_tokens(spark, output).collect()


@side_by_side
def test_empty_input_writes_no_token_files(spark, tokenizer_file, output):
    assert write_tokens(documents(spark, []), output, tokenizer_file).isEmpty()
    assert read_tokens(spark, output).collect() == []


@pytest.mark.parametrize("count", [1, 2, 255, 256, 257, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 300, 250_000])
def test_block_encoding_round_trips(count, vocabulary):
    rng = np.random.default_rng(count)
    for ids in (
        rng.integers(vocabulary, size=count),
        rng.zipf(1.5, count) % vocabulary,
    ):
        assert (decode_block(encode_block(ids)) == ids).all()


@pytest.mark.parametrize("order", [1, 2])
def test_ids_predictable_from_context_compress_well_below_unigram_entropy(order):
    rng = random.Random(order)
    ids = [0, 1]
    for _ in range(200_000):
        predicted_id = (3 * ids[-1] + 5 * ids[-2] * (order == 2) + 1) % 64
        ids.append(predicted_id if rng.random() < 0.95 else rng.randrange(64))
    bits_per_id = 8 * len(encode_block(np.array(ids))) / len(ids)
    rng.shuffle(ids)
    assert bits_per_id < 1.6
    assert 5.9 < 8 * len(encode_block(np.array(ids))) / len(ids) < 6.3


def test_corrupt_block_fails_checksum():
    block = bytearray(encode_block(np.random.default_rng(0).integers(1000, size=5000)))
    block[-300] ^= 0x10
    with pytest.raises(ValueError, match="checksum"):
        decode_block(bytes(block))
