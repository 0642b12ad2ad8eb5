"""Test BPE encoding and token counts against the reference tokenizer libraries."""

import base64
import hashlib
import random

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)
from tracecost.llm import bpe, queries
from tracecost.llm.queries import BYTE_LEVEL_RANKS, PIECE_MODEL, tokenizer_file
from tracecost.llm.token_counts import TokenCounter, count_tokens


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_texts() -> list[str]:
    fragments = [
        *"ab1'.é語▁ \n\t ́İΣ",
        "  ",
        " ",
        " ",
        "'s",
        "the",
        "<s>",
        "<|endoftext|>",
    ]
    return ["".join(random.Random(n).choices(fragments, k=n)) for n in range(400)]


def reference_encoder(name: str):
    lines = (
        line.rpartition(b" ") for line in tokenizer_file(name).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding(name, **options).encode_ordinary


@pytest.fixture(
    scope="module", params=[BYTE_LEVEL_RANKS, "byte_bpe_multi_50k.tiktoken"]
)
def encoders(request):
    return bpe.Vocabulary.load(tokenizer_file(request.param)), reference_encoder(
        request.param
    )


def test_blockwise_encoding_matches_tiktoken_and_round_trips(spark, encoders):
    vocabulary, reference_encode = encoders
    texts = [*EDGE_CASE_TEXTS, *random_texts(), generate_text(0, 100_000, "east")]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, block_bytes=20_000)
    actual = collect_by_doc_id(
        bpe.decode(encoded_df, vocabulary), "token_ids", "decoded"
    )
    assert actual == [
        (reference_encode(text or ""), (text or "").encode()) for text in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs", "Cn"])), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(encoders, texts):
    vocabulary, reference_encode = encoders
    assert bpe.encode_block(pa.array(texts), vocabulary).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_invalid_token_ids_decode_to_null(encoders):
    vocabulary, reference_encode = encoders
    ids = pa.array(
        [
            reference_encode("ok"),
            None,
            [],
            [10**6],
            [-1],
            [None],
            reference_encode("é"),
        ],
        pa.list_(pa.int32()),
    )
    expected = [b"ok", None, b"", None, None, None, "é".encode()]
    assert bpe.decode_block(ids, vocabulary).to_pylist() == expected


def test_vocabulary_rejects_unreachable_tokens_and_missing_bytes():
    single_bytes = {bytes([value]): value for value in range(256)}
    with pytest.raises(ValueError, match="token 256"):
        bpe.Vocabulary.from_ranks({**single_bytes, b"abc": 256, b"ab": 257})
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_sample_round_trip_digests_match_reference(spark, sample_dir, sample_texts):
    result_df = queries.bpe_round_trip(spark, sample_dir)
    expected_ids = map(reference_encoder(BYTE_LEVEL_RANKS), sample_texts)
    assert collect_by_doc_id(result_df, *result_df.columns[1:]) == [
        (len(ids), sha256(" ".join(map(str, ids))), sha256(text))
        for ids, text in zip(expected_ids, sample_texts)
    ]


def reference_token_counts(name: str, texts: list[str]) -> list[int]:
    path = str(tokenizer_file(name))
    if name.endswith(".model"):
        return list(
            map(
                len, sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
            )
        )
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", [PIECE_MODEL, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_splitting_texts_preserves_token_counts(spark, name):
    texts = [*EDGE_CASE_TEXTS, *random_texts(), generate_text(0, 50_000, "south")]
    counter = TokenCounter.load(tokenizer_file(name))
    full_texts = [text or "" for text in texts]
    assert counter.can_split
    counts_df = count_tokens(documents(spark, texts), counter, batch_bytes=20_000)
    expected = zip(
        (len(text.encode()) for text in full_texts),
        reference_token_counts(name, full_texts),
    )
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens") == list(expected)


def test_text_is_not_split_when_tokens_span_spaces(tmp_path):
    vocabulary = {"a": 0, " ": 1, "a ": 2, "a a": 3}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("a", " "), ("a ", "a")])
    )
    tokenizer.save(str(tmp_path / "phrases.json"))
    text = "a " * 200 + "a"
    counts = TokenCounter.load(tmp_path / "phrases.json").count(pa.array([text]))
    assert counts.tolist() == [len(tokenizer.encode(text))]


def test_sample_token_counts_match_reference(spark, sample_dir, sample_texts):
    actual = collect_by_doc_id(
        queries.token_counts(spark, sample_dir), "n_tokens", "over_limit"
    )
    assert actual == [
        (n, n > 4096) for n in reference_token_counts(PIECE_MODEL, sample_texts)
    ]
