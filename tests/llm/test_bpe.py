"""Tests for BPE encoding and decoding, using the tokenizers library on unsplit texts as the reference."""

import json
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import encoding, queries
from marketlens.llm.bpe import BytePairCodec, ForcedBoundaryCodec
from marketlens.llm.encoding import LibraryEncoder, resolve_tokenizer_path
from tests.comparing import assert_rows_equal, physical_plan
from tests.llm.corpora import (
    edge_case_documents,
    prose,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

VOCABULARIES = [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]

# Fragments that affect split points: whitespace variants, punctuation, contractions, special tokens and accents.
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,!'<|>aZ0éßİΣ\u0301中😀\x00",
    "  ",
    "'s",
    "the",
    "</w>",
    "<| |>",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "abab" * 20]
TEXTS = st.lists(
    st.one_of(
        st.none(), st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    ),
    max_size=6,
)


@cache
def definition(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text()


@cache
def loaded(kind, name: str):
    return kind(definition(name))


def reference_token_ids(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("kind", [ForcedBoundaryCodec, LibraryEncoder])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer(kind, name, texts):
    expected = reference_token_ids(loaded(Tokenizer.from_str, name), texts)
    assert (
        loaded(kind, name).encode(pa.array(texts, pa.string())).to_pylist() == expected
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(id_lists=st.lists(st.lists(st.integers(0, 400) | st.integers(0, 51_000))))
def test_decode_matches_reference_tokenizer(name, id_lists):
    expected = loaded(Tokenizer.from_str, name).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert (
        loaded(ForcedBoundaryCodec, name)
        .decode(pa.array(id_lists, pa.list_(pa.int32())))
        .to_pylist()
        == expected
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encodes_short_and_very_long_words(name):
    long_word = prose(1, 20_000).replace(" ", "").replace(".", "")
    texts = [
        "a" * 100_000,
        long_word,
        *(long_word[:length] for length in range(70)),
        *("=" * n for n in range(70)),
    ]
    expected = reference_token_ids(loaded(Tokenizer.from_str, name), texts)
    assert (
        loaded(ForcedBoundaryCodec, name).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_byte_pair_absent_from_all_tokens_forces_boundary():
    vocab = json.loads(definition(queries.BYTE_VOCABULARY))["model"]["vocab"]
    word = "thejQxzq"
    boundaries = loaded(ForcedBoundaryCodec, queries.BYTE_VOCABULARY).forced_boundaries(
        np.array(list(word.encode()))
    )
    expected = [
        not any(word[i : i + 2] in token for token in vocab)
        for i in range(len(word) - 1)
    ]
    assert boundaries.tolist() == [True, *expected, True] and len(set(expected)) == 2


@pytest.mark.parametrize("kind", [ForcedBoundaryCodec, LibraryEncoder])
def test_texts_are_not_split_when_tokenizer_adds_prefix_space(kind):
    config = json.loads(definition(queries.BYTE_VOCABULARY))
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one\ntwo, three", "", "a <| |> b"]
    expected = reference_token_ids(Tokenizer.from_str(json.dumps(config)), texts)
    assert kind(json.dumps(config)).encode(pa.array(texts)).to_pylist() == expected


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "CACHED_PIECES", 150)
    name = queries.BYTE_VOCABULARY
    for text in map(prose, range(5)):
        expected = reference_token_ids(loaded(Tokenizer.from_str, name), [text])
        assert (
            loaded(LibraryEncoder, name).encode(pa.array([text])).to_pylist()
            == expected
        )


def test_rejects_non_byte_level_tokenizer():
    config = json.loads(definition(queries.BYTE_VOCABULARY)) | {
        "pre_tokenizer": {"type": "Whitespace"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        ForcedBoundaryCodec(json.dumps(config))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(queries.BYTE_VOCABULARY))
    docs = with_conflicting_columns(table(spark, edge_case_documents()))
    decoded_df = docs.select("doc_id", codec.decode(codec.encode("text")))
    assert_rows_equal(
        decoded_df, [(doc_id, text or "") for doc_id, text, _ in edge_case_documents()]
    )
    assert "hashpartitioning" not in physical_plan(decoded_df)
    assert table(spark, []).select(codec.encode("text")).collect() == []


def test_bpe_round_trip_query_matches_reference_digests(spark, small_shop):
    tokenizer = loaded(Tokenizer.from_str, queries.WORD_VOCABULARY)
    expected = []
    for doc_id, text in read_parquet_rows(small_shop, "documents", "doc_id", "text"):
        (ids,) = reference_token_ids(tokenizer, [text])
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts))
        )
    assert_rows_equal(queries.bpe_round_trip(spark, small_shop), expected)
