import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from tests.llm.corpus import create_documents_df, make_edge_case_rows
from wakeline.llm import queries
from wakeline.llm.packing import (
    ID_TYPE,
    HarmonicPacker,
    unpack_sequences,
    pack_documents,
)


def test_sequences_have_fixed_piece_count_per_size_class_and_little_padding():
    packer, rng = HarmonicPacker(), random.Random(0)
    lengths = [int(rng.lognormvariate(6.5, 1.2)) + 1 for _ in range(5000)]
    pieces = (
        piece
        for doc_id, length in enumerate(lengths)
        for piece in packer.cut(doc_id, np.zeros(length))
    )
    sequences = [
        [len(piece.ids) for piece in sequence] for sequence in packer.fill(pieces)
    ]
    for sizes in sequences[: -packer.classes - 1]:
        size_classes = {2048 // size for size in sizes}
        assert size_classes == {len(sizes)} or min(size_classes) > packer.classes
    assert max(map(sum, sequences)) <= 2048
    assert sum(lengths) == sum(map(sum, sequences)) > 0.98 * 2048 * len(sequences)


def test_full_slack_splits_only_documents_exceeding_sequence_length():
    assert list(HarmonicPacker(slack=1).piece_lengths(1025)) == [1025]
    assert list(HarmonicPacker(slack=1).piece_lengths(5000)) == [2048, 2048, 904]
    assert list(HarmonicPacker().piece_lengths(1025)) == [1024, 1]


def test_every_token_of_edge_case_documents_is_packed_once(
    spark, vocabulary, tokenizer
):
    sequences_df = pack_documents(
        create_documents_df(spark, make_edge_case_rows()), vocabulary, pad_id=7
    )
    packed_token_counts = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in unpack_sequences(sequences_df).collect()
        for position, token in enumerate(
            np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start
        )
    )
    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, 1])
        for doc_id, text in make_edge_case_rows()
    ]
    assert packed_token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded_docs
        for token in enumerate(ids)
    )
    for row in sequences_df.collect():
        padding = np.frombuffer(row.input_ids, ID_TYPE)[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (2048 - row.n_tokens)
        )


def test_packed_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, sample_dir, sample_rows, tokenizer
):
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in sample_rows
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    doc_offsets = defaultdict(int)
    sequence_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.start):
        piece_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], ID_TYPE
        )
        assert (piece.start, piece.ids_crc32) == (
            doc_offsets[piece.doc_id],
            zlib.crc32(piece_ids),
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == sequence_offsets[piece.sequence_id]
        sequence_offsets[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_offsets.values()) <= 2048


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(create_documents_df(spark, []), vocabulary).collect() == []
