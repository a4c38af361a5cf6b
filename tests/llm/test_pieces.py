"""Tests that encoding and decoding match the sentencepiece library."""

import os
import random
from hashlib import sha256
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rosterflow.llm import jobs, prefix_table
from rosterflow.llm.arrays import sizes_to_offsets
from rosterflow.llm.pieces import DEFAULT_MODEL, PieceModel
from rosterflow.llm.prefix_table import PrefixTable
from tests.llm.support import EDGE_CASE_DOCS, documents, generate_text
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def reference_bpe_encode(word: str, scores: dict[str, int]) -> list[str]:
    parts = list(word)
    while merges := [
        (-scores[a + b], pos)
        for pos, (a, b) in enumerate(pairwise(parts))
        if a + b in scores
    ]:
        pos = min(merges)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=5
    ),
    st.randoms(use_true_random=True),
)
def test_prefix_table_matches_reference_bpe_with_ties_and_unreachable_pieces(
    merges, rng
):
    scores = merges | {"a": 0, "b": 0}
    words = ["".join(rng.choices("abababc", k=rng.randint(1, 30))) for _ in range(80)]
    text = "".join(words)
    with patch.object(prefix_table, "_MEMO_BITS", 5):
        table = PrefixTable(scores)
        ends, pieces = table.split(
            np.array([*map(ord, text)]), sizes_to_offsets([*map(len, words)])
        )
    actual = [table.spellings[piece] or text[end] for end, piece in zip(ends, pieces)]
    assert actual == [
        piece for word in words for piece in reference_bpe_encode(word, scores)
    ]


def test_edge_case_round_trip_matches_sentencepiece(spark, model, library):
    rng = random.Random(1)
    parts = [
        *model.ids,
        *[" ", "  ", "▁", "\n", "\r", "\t", "\x00", "\U0010ffff", "<s>"] * 900,
    ]
    texts = [
        *(text for _, text in EDGE_CASE_DOCS),
        *(" " * n + suffix for n in range(70) for suffix in ("", "x", "\n")),
        *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)),
        "a" * 100_001,
        generate_text(1, 400_000),
    ]
    docs = documents(spark, list(enumerate(texts + texts[:5])), clashing=True)
    rows = collect_rows(docs.select("text", model.round_trip("text").alias("coded")))
    assert len(rows) == len(texts) + 5
    for row in rows:
        ids = library.encode(row["text"] or "")
        assert row["coded"] == {"ids": ids, "decoded": library.decode(ids)}


def test_invalid_utf8_encoding_matches_sentencepiece(spark, model, library):
    # Synthetic input with deliberately invalid UTF-8 sequences.
    invalid_utf8 = b"a\xff\xfe \xe2\x82b\xed\xa0\x80"
    texts = spark.createDataFrame([(invalid_utf8,)], "raw binary").selectExpr(
        "string(raw) AS text"
    )
    assert texts.select(model.encode("text")).first()[0] == library.encode(invalid_utf8)


def test_decoding_random_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    id_pool = [*range(300), *[0, 1, 2, model.ids[" "], model.byte_ids[32]] * 30]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(3000)]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    for ids, text in ids_df.select("ids", model.decode("ids")).collect():
        assert text == library.decode(ids)


def test_decode_handles_null_and_out_of_range_ids(spark, model, library):
    ids_df = spark.createDataFrame([(None,), ([None, -1, 10**6],)], "ids array<int>")
    texts = [row[0] for row in ids_df.select(model.decode("ids")).collect()]
    assert texts == ["", library.decode([library.unk_id()] * 3)]


def test_job_computes_digests_for_every_document(spark, sample_data, library):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := library.encode(doc["text"] or "")),
            "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(library.decode(ids).encode()).hexdigest(),
        }
        for doc in sample_data["documents"]
    ]
    assert_same_rows(
        collect_rows(jobs.piece_digests(spark, sample_data.path)), expected
    )
