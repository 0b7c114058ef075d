"""Test that BPE token IDs match an independent reference encoder and decode to the original bytes."""

import base64
import hashlib
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.llm import queries
from claimflow.llm.bpe import Codec, Vocabulary, decode_tokens, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    keeps_extra_columns,
    make_documents,
    prose,
    collect_rows,
    read_stored_rows,
    table,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TRICKY_CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0   　'stdel1٣.é€日😀"


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def other_encoder(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(ranks) -> Vocabulary:
    return Vocabulary.from_ranks(ranks)


@pytest.fixture(scope="module")
def codec(vocabulary) -> Codec:
    return Codec(vocabulary.definition)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(st.text(TRICKY_CHARACTERS), min_size=1, max_size=5))
def test_chunking_preserves_token_ids_and_offsets(codec, other_encoder, texts):
    batch = pa.array([b"before", *map(str.encode, texts)], pa.binary())[1:]
    ids = codec.encode(batch)
    assert ids.to_pylist() == [other_encoder.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).equals(batch)
    spans = [
        list(zip(starts, ends))
        for starts, ends in zip(
            *(bounds.to_pylist() for bounds in codec.character_spans(ids))
        )
    ]
    assert spans == [codec.tokenizer.encode(text).offsets for text in texts]


def test_encode_decode_round_trip_with_edge_cases(spark, vocabulary, other_encoder):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "x" * 5000, prose(1, 800_000)]
    docs_df = table(
        spark, make_documents(texts) + [make_document(None, "twice")] * 2, clashing=True
    )
    rows = collect_rows(
        decode_tokens(encode_texts(docs_df, vocabulary, offsets=True), vocabulary)
    )
    assert len(rows) == len(texts) + 2 and keeps_extra_columns(rows)
    for row in rows:
        assert row["token_ids"] == other_encoder.encode_ordinary(row["text"] or "")
        assert row["decoded_text"] == (row["text"] or "") and row["n_tokens"] == len(
            row["token_starts"]
        )
    assert (
        collect_rows(
            decode_tokens(encode_texts(docs_df.limit(0), vocabulary), vocabulary)
        )
        == []
    )


def test_decoding_split_characters_and_unknown_ids(spark, vocabulary, ranks):
    first_id, second_id = (ranks[bytes([byte])] for byte in "é".encode())
    id_lists = [[first_id, second_id], [first_id], None, [10**6], [-1], [None]]
    rows = [{"doc_id": n, "token_ids": ids} for n, ids in enumerate(id_lists)]
    schema = pa.schema({"doc_id": pa.int64(), "token_ids": pa.list_(pa.int64())})
    result = collect_by_id(decode_tokens(table(spark, rows, schema), vocabulary))
    assert [result[n]["decoded_text"] for n in range(6)] == [
        "é",
        "�",
        "",
        None,
        None,
        None,
    ]
    assert result[1]["decoded"] == b"\xc3"


def test_sample_document_digests_match_reference(spark, data_root, other_encoder):
    result = collect_by_id(queries.byte_bpe_round_trip(spark, f"{data_root}/sf0.01"))
    for doc in read_stored_rows(f"{data_root}/sf0.01", "documents"):
        ids = other_encoder.encode_ordinary(doc["text"])
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4").tobytes(), doc["text"].encode())
        ]
        assert list(result[doc["doc_id"]].values()) == [
            doc["doc_id"],
            len(ids),
            *digests,
        ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.from_ranks({b"a": 0})
