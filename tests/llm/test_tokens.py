import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    sha256,
)
from tests.support.compare import assert_rows_equal
from wakeline.llm import bpe, queries
from wakeline.llm.vocabulary import Vocabulary

EDGE_CASE_STRINGS = [
    *" \n\t\r\x00\x1c\x85\xa0\u2003\u3000'sdé1.😀語\u180e\U00011f04",
    "  ",
    "'ll",
    "the",
    "====",
    "<|endoftext|>",
]
TEXT_PART_STRATEGY = st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8")
TEXTS_STRATEGY = st.lists(
    st.lists(TEXT_PART_STRATEGY, max_size=150).map("".join), max_size=4
)


@settings(deadline=None, max_examples=400)
@given(TEXTS_STRATEGY)
def test_encode_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encode_matches_reference_tokenizer_for_all_bmp_characters(
    vocabulary, tokenizer
):
    code_points = [*range(0xD800), *range(0xE000, 0x10000)]
    texts = [
        " ".join(
            f"a{chr(code_point)}'s 1{chr(code_point)}\n\n"
            for code_point in code_points[offset::8]
        )
        for offset in range(8)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        encoding.ids for encoding in tokenizer.encode_batch(texts)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    vocabulary, tokenizer, ids
):
    decoded = vocabulary.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [tokenizer.decode(ids, skip_special_tokens=False), ""]


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY)
def test_chunked_encoding_matches_full_text_encoding(vocabulary, tokenizer, texts):
    texts = [text * 5 for text in texts]
    chunks = bpe.ContentDefinedChunks(pa.array(texts, pa.string()), chunk_bytes=24)
    encoded_chunks = chunks.encode(
        pa.repeat(True, len(chunks.digests)).to_numpy(zero_copy_only=False), vocabulary
    )
    assert chunks.join(encoded_chunks, vocabulary).to_pylist() == [
        tokenizer.encode(text).ids for text in texts
    ]


def test_edge_case_documents_round_trip_and_shared_chunks_are_reused(
    spark, vocabulary, tokenizer
):
    passage = generate_text("shared", 400)
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_text(1, 30)} {passage}"),
        (2, f"{generate_text(2, 77)}{passage}!"),
        (3, generate_text(3, 400)),
    ]
    encoded_df = bpe.encode_documents(
        create_documents_df(spark, rows), vocabulary, chunk_bytes=64
    )
    decoded_df = bpe.decode_documents(
        encoded_df.withColumn("text", F.lit("stale")), vocabulary
    )
    expected = [
        (doc_id, tokenizer.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows_equal(decoded_df.select("doc_id", "ids", "text"), expected)
    reuse_ratios = dict(
        encoded_df.filter("doc_id IN (1, 2, 3)")
        .selectExpr("doc_id", "n_shared_chunks / n_chunks")
        .collect()
    )
    assert min(reuse_ratios[1], reuse_ratios[2]) > 0.6 and reuse_ratios[3] == 0


def test_query_matches_reference_tokenizer_on_sample_data(
    spark, sample_dir, sample_rows, tokenizer
):
    encoded = [
        (doc_id, tokenizer.encode(text).ids, text) for doc_id, text in sample_rows
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(queries.token_round_trip(spark, sample_dir), expected)


def test_empty_input_returns_no_tokens(spark, vocabulary):
    assert (
        bpe.decode_documents(
            bpe.encode_documents(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
