"""Tests for the Feistel permutation, token shard round trips and resumable reads."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from quotemill.llm import queries, token_shards
from quotemill.llm.feistel import permute
from quotemill.llm.token_shards import read_index, read_sequences, write_token_shards
from quotemill.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, to_row_multiset, documents, generate_text
from tests.support.compare import sorted_rows

# Synthetic vocabulary: every single byte plus a few BPE merges.
TOKENS = [*(bytes([byte]) for byte in range(256)), b"th", b" th", b"  ", b"er", b" \n"]
SMALL_TOKENIZER = Tokenizer({token: rank for rank, token in enumerate(TOKENS)})


@pytest.fixture(scope="module")
def published():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name a folder of vocabularies.")
    return Tokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


def decode_shard(path, tokenizer):
    """Restore the original sequence order, strip the padding and decode each document."""
    manifest = token_shards.Manifest.load(path)
    size = manifest.n_sequences
    tokens = np.array(list(read_sequences(path)))[
        permute(np.arange(size), size, manifest.key)
    ]
    tokens, padding = np.split(tokens.ravel(), [manifest.n_tokens])
    assert (padding == tokenizer.pad_id).all() and len(
        padding
    ) < manifest.sequence_length
    encoded_docs = np.split(tokens, np.flatnonzero(tokens == tokenizer.end_id) + 1)[:-1]
    return tokenizer.encoding().decode_batch(
        [ids[:-1].tolist() for ids in encoded_docs]
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    slots = permute(np.arange(size), size, "key")
    assert sorted(slots) == list(range(size))
    assert permute(slots, size, "key", inverse=True).tolist() == list(range(size))


def test_permutations_are_uncorrelated_and_support_large_ranges():
    permutations = [
        np.arange(20_000),
        *(permute(np.arange(20_000), 20_000, key) for key in "ab"),
    ]
    assert np.corrcoef(permutations) == pytest.approx(np.eye(3), abs=0.03)
    slots = permute([0, 10**15 - 1], 10**15, "a")
    assert permute(slots, 10**15, "a", inverse=True).tolist() == [0, 10**15 - 1]
    with pytest.raises(ValueError):
        permute([5], 5, "a")


def test_per_word_encoding_matches_full_text_encoding(spark, published):
    rng = np.random.default_rng(0)
    parts = [
        *"  \n\t\xa0\u2003\u3000\x85\x1f.1é世😀",
        "the",
        "'s",
        "ing",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choice(parts, size)) for size in rng.integers(0, 30, 3000)]
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", published.token_ids("text")
    )
    encode_full_text = published.encoding().encode_ordinary
    assert [
        np.frombuffer(ids, "<u2").tolist() for _, ids in sorted_rows(encoded_df)
    ] == [[*encode_full_text(text), published.end_id] for text in texts]


def test_shards_have_fixed_stride_and_reads_resume_from_any_sequence(
    spark, tmp_path, like_a_cluster
):
    texts = [generate_text(n, n) for n in range(40)]
    docs = documents(spark, enumerate(texts))
    path = f"{tmp_path}/a"
    manifest = write_token_shards(
        docs, path, SMALL_TOKENIZER, "k", sequence_length=32, shard_sequences=25
    )
    decoded_texts = decode_shard(path, SMALL_TOKENIZER)
    assert sorted(decoded_texts) == sorted(texts)
    shard_contents = [file.read_bytes() for file in sorted(tmp_path.glob("a/*.bin"))]
    assert {len(data) for data in shard_contents[:-1]} == {25 * 32 * 2}
    for start in (1, 25, 49, manifest.n_sequences, manifest.n_sequences + 1):
        assert (
            b"".join(read_sequences(path, start))
            == b"".join(shard_contents)[start * 64 :]
        )
    index = sorted_rows(read_index(spark, path).select("sequence", "doc_ids"))
    assert [
        texts[n] for n in dict.fromkeys(n for _, ids in index for n in ids)
    ] == decoded_texts
    write_token_shards(
        docs.repartition(3), f"{tmp_path}/b", SMALL_TOKENIZER, "k", 32, 25, passes=1
    )
    assert [
        file.read_bytes() for file in sorted(tmp_path.glob("b/*.bin"))
    ] == shard_contents


def test_rerun_completes_interrupted_write(spark, tmp_path, monkeypatch):
    docs = documents(spark, [(1, generate_text(1))])
    path = f"{tmp_path}/shards"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(token_shards, "_index", lambda _: 1 / 0)
        write_token_shards(docs, path, SMALL_TOKENIZER)
    with pytest.raises(FileNotFoundError):
        next(read_sequences(path))
    write_token_shards(docs, path, SMALL_TOKENIZER)
    assert decode_shard(path, SMALL_TOKENIZER) == [generate_text(1)]
    with pytest.raises(FileExistsError):
        write_token_shards(docs, path, SMALL_TOKENIZER)


def test_edge_case_rows_with_uint32_token_ids(odd_docs, tmp_path):
    tokenizer = Tokenizer(SMALL_TOKENIZER.ranks | {b"an": 70_000})
    assert write_token_shards(odd_docs, f"{tmp_path}/shards", tokenizer).dtype == "<u4"
    assert Counter(decode_shard(f"{tmp_path}/shards", tokenizer)) == Counter(
        t or "" for _, t in EDGE_CASE_ROWS
    )


def test_empty_input(spark, no_docs, tmp_path):
    path = f"{tmp_path}/shards"
    assert write_token_shards(no_docs, path, SMALL_TOKENIZER).n_shards == 0
    assert not list(read_sequences(path))
    assert read_index(spark, path).isEmpty()
    assert token_shards.read_token_shards(spark, path).isEmpty()


def test_query_matches_shard_contents(spark, published, tmp_path):
    text = generate_text(1, 3000)
    documents(spark, [(7, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    ids = [*published.encoding().encode_ordinary(text), published.end_id]
    padded = np.array(ids + [published.pad_id] * (-len(ids) % 2048), "<u2").reshape(
        -1, 2048
    )
    result = queries.training_sequences(spark, str(tmp_path))
    assert sorted_rows(
        result.select("sequence", "n_tokens", "doc_ids", "tokens_crc32")
    ) == [
        (n, min(2048, len(ids) - 2048 * n), [7], zlib.crc32(row))
        for n, row in enumerate(padded)
    ]
    assert sorted(to_row_multiset(result, "slot", "byte_offset")) == [
        (n, 4096 * n) for n in range(len(padded))
    ]
