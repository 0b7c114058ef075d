"""Test that spilled and merged alignment counts match an in-memory reference that encodes whole texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from claimflow.llm import queries
from claimflow.llm.alignment import align_tokenizers
from claimflow.llm.bpe import CHARACTER_TO_BYTE, Vocabulary
from tests.llm.corpus import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document,
    make_documents,
    prose,
    collect_rows,
    read_stored_rows,
    table,
    write_tables,
)

TEXT_FRAGMENTS = [
    *"   \n\n\t\r\xa0 　\x85\x1c'.,1é好😀—",
    "the",
    "'s",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
    "2024",
]


class ReferenceAlignment:
    """Reference implementation that encodes unchunked texts with both tokenizers and counts pairs in memory."""

    def __init__(self, rows: list[dict]) -> None:
        a_file, b_file = (
            f"{os.environ['TOKENIZER_DIR']}/{name}"
            for name in queries.ALIGNED_TOKENIZER_FILES
        )
        self._a = Tokenizer.from_file(a_file)
        self._b = SentencePieceProcessor(model_file=b_file)
        self._a.encode_special_tokens = True
        doc_groups = [self._groups(row["text"]) for row in rows]
        self.counts = Counter(
            pair for groups in doc_groups for pair in self._links(groups)
        )
        self.highest = {
            a: count for (a, _), count in reversed(self.counts.most_common())
        }
        self.documents = [
            self._document(row["doc_id"], groups)
            for row, groups in zip(rows, doc_groups)
        ]

    def _groups(self, text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text:
            return []
        ids = self._a.encode(f" {text}", add_special_tokens=False).ids, self._b.encode(
            text
        )
        token_bytes = (
            [
                self._a.id_to_token(i).translate(CHARACTER_TO_BYTE).encode("latin-1")
                for i in ids[0]
            ],
            [
                (
                    bytes([int(piece[1:-1], 16)])
                    if piece.startswith("<0x")
                    else piece.replace("▁", " ").encode()
                )
                for piece in self._b.id_to_piece(ids[1])
            ],
        )
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        a, b = (
            {end: n for n, end in enumerate(accumulate(map(len, tokens), initial=0))}
            for tokens in token_bytes
        )
        return [
            (ids[0][a[x] : a[y]], ids[1][b[x] : b[y]])
            for x, y in pairwise(sorted(a.keys() & b.keys()))
        ]

    @staticmethod
    def _links(groups: list) -> Counter:
        links = Counter()
        for a_ids, b_ids in groups:
            for a, a_count in Counter(a_ids).items():
                links.update(
                    {(a, b): a_count * b_count for b, b_count in Counter(b_ids).items()}
                )
        return links

    def _document(self, doc_id: int | None, groups: list) -> dict:
        links = self._links(groups)
        return {
            "doc_id": doc_id,
            "n_a": sum(len(a_ids) for a_ids, _ in groups),
            "n_b": sum(len(b_ids) for _, b_ids in groups),
            "n_groups": len(groups),
            "n_links": links.total(),
            "n_best": sum(
                n
                for pair, n in links.items()
                if self.counts[pair] == self.highest[pair[0]]
            ),
            "count_sum": sum(n * self.counts[pair] for pair, n in links.items()),
            "groups": ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        }


@pytest.fixture(scope="module")
def tokenizers(spark):
    return queries.read_tokenizer_pair(spark)


@pytest.mark.parametrize(
    "layout", [{}, {"radix_bits": 1, "fan_in": 3, "run_bytes": 2000}]
)
def test_edge_cases_match_reference_with_default_and_multilevel_merge(
    spark, tokenizers, layout
):
    fuzz_texts = [
        "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=seed % 25))
        for seed in range(600)
    ]
    rows = make_documents(
        [
            *EDGE_CASE_TEXTS,
            " ",
            " a",
            "a ",
            "a  b",
            "has a ▁ mark",
            *fuzz_texts,
            *map(prose, range(20)),
        ]
    )
    rows += [make_document(None, prose(1), None)] * 3
    aligned = align_tokenizers(table(spark, rows, clashing=True), tokenizers, **layout)
    reference = ReferenceAlignment(rows)

    assert sorted(collect_rows(aligned.documents), key=str) == sorted(
        reference.documents, key=str
    )
    assert sorted(tuple(row.values()) for row in collect_rows(aligned.pairs)) == sorted(
        (a, b, count, count == reference.highest[a])
        for (a, b), count in reference.counts.items()
    )


def test_empty_or_lossily_tokenized_text_has_no_tokens(spark, tokenizers):
    aligned = align_tokenizers(
        table(spark, make_documents([None, "", "words before the ▁ mark"])), tokenizers
    )
    assert [list(row.values())[1:] for row in collect_rows(aligned.documents)] == [
        [0, 0, 0, 0, 0, 0, ""]
    ] * 3
    assert collect_rows(aligned.pairs) == []


def test_long_texts_and_groups_are_not_truncated(spark, tokenizers):
    rows = make_documents(
        [prose(0, 60_000), *(unit * 20_000 for unit in ("a", "-", "er", "ll"))]
    )
    result = collect_by_id(
        align_tokenizers(table(spark, rows), tokenizers, run_bytes=100_000).documents
    )
    assert [result[row["doc_id"]] for row in rows] == ReferenceAlignment(rows).documents
    assert max(row["n_links"] for row in result.values()) > 10**7


def test_sample_document_counts_and_digests_match_reference(spark, data_root, tmp_path):
    rows = read_stored_rows(f"{data_root}/sf0.001", "documents") + make_documents(
        EDGE_CASE_TEXTS, first_id=10**9
    )
    result = collect_by_id(
        queries.tokenizer_alignment(
            spark, write_tables(tmp_path, documents=(rows, DOCUMENTS))
        )
    )
    for expected in ReferenceAlignment(rows).documents:
        groups = expected.pop("groups")
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        assert result.pop(expected["doc_id"]) == expected | {"groups_sha256": digest}
    assert not result


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.read(spark, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, tokenizers):
    aligned = align_tokenizers(table(spark, []), tokenizers)
    assert collect_rows(aligned.documents) == collect_rows(aligned.pairs) == []
