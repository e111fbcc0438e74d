"""Tests for token encoding and decoding, checked against the sentencepiece library on full texts."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tenuremart.llm import queries
from tenuremart.llm.merge_agenda import MergeRules
from tenuremart.llm.piece_codec import PieceCodec
from tenuremart.llm.tokenization import decode_ids, default_model_path, encode_texts
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "   ",
    " " * 19,
    "▁",
    "\n",
    "\r",
    "\0",
    "the",
    "aaa",
    "==",
    "<s>",
    "é",
    "梦",
    "🦜",
]
FRAGMENTS += [" " * 70, "there" * 14]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=str(default_model_path()))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(default_model_path().read_bytes(), check_stride=1)


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join))
)
@settings(deadline=None, max_examples=300)
def test_codec_matches_sentencepiece_on_arbitrary_texts(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.string()), with_ends=True)
    assert encoded.to_pylist() == [
        library.encode(t, add_bos=True, add_eos=True) for t in texts
    ]
    assert codec.decode(encoded).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


def test_decode_matches_sentencepiece_on_unknown_ids_and_invalid_utf8(codec, library):
    rng = random.Random(0)
    id_lists = [
        rng.choices([0, *range(3, 400), 28705], k=rng.randint(1, 9)) for _ in range(500)
    ]
    assert codec.decode(
        pa.array(id_lists, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(id_lists)


def test_encode_validation_detects_corrupted_merge_rules():
    corrupted_codec = PieceCodec(default_model_path().read_bytes(), check_stride=64)
    corrupted_codec.rules = MergeRules({}, corrupted_codec.rules.byte_ids)
    with pytest.raises(ValueError, match="another result"):
        corrupted_codec.encode(
            pa.array(["", "not checked as a whole"]), with_ends=False
        )


def test_round_trips_edge_case_rows(spark, library):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "a" * 30_000,
        generate_random_text(random.Random(0), 250_000),
    ]
    docs = documents(spark, [(None, text) for text in texts])
    docs = with_conflicting_columns(docs, "token_ids", "decoded")
    model_path = default_model_path()
    actual = decode_ids(
        encode_texts(docs, model_path, with_ends=False), model_path
    ).collect()
    assert_columns_preserved(actual)
    assert len(actual) == len(texts)
    for row in actual:
        assert (row.token_ids, row.decoded) == (
            library.encode(row.text or ""),
            row.text or "",
        )


def test_handles_empty_input(spark):
    model_path = default_model_path()
    assert (
        decode_ids(encode_texts(documents(spark, []), model_path), model_path).collect()
        == []
    )


def test_query_matches_sentencepiece_and_encodes_once_without_shuffle(
    spark, sample_dir, library
):
    encoded_df = queries.sentencepiece_coding(spark, sample_dir)
    actual = collect_by_id(encoded_df)
    for doc in queries.read_table(spark, sample_dir, "documents").collect():
        ids = library.encode(doc.text, add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        digests = [hashlib.sha256(payload).hexdigest() for payload in payloads]
        assert actual[doc.doc_id][1:] == (len(ids), *digests)
    assert get_physical_plan(encoded_df).count(
        "encode("
    ) == 1 and "Exchange" not in get_physical_plan(encoded_df)
