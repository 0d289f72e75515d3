from string import ascii_letters

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from wakeline.llm.packing import ID_TYPE

PASSAGE = generate_text("passage", 90)
SAMPLE_DOCS = [
    (1, generate_text(1, 200)),
    (2, "12345 67890 " * 40),
    (3, generate_text(3, 200).replace(" ", "### ")),
    (4, generate_text(1, 199)),
    (5, f"{generate_text(5, 200)}.{PASSAGE}"),
    (6, f"{generate_text(6, 200)}!{PASSAGE}"),
]


def table(spark, rows):
    lang = F.when(F.col("doc_id") != 5, "xx")
    return create_documents_df(spark, rows).withColumns(
        {"lang": lang, "n_chars": F.length("text").cast("long")}
    )


def test_each_stage_keeps_expected_documents_on_edge_case_input(spark, tmp_path):
    docs, doc_ids_per_stage = table(spark, SAMPLE_DOCS + make_edge_case_rows()), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_dtypes
            and docs.filter("n_chars != length(text)").isEmpty()
        )
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        doc_ids_per_stage.append(
            sorted(
                {row.doc_id for row in docs.filter("doc_id BETWEEN 1 AND 6").collect()}
            )
        )
    assert doc_ids_per_stage == [
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 5, 6],
        [1, 5, 6],
        [1, 5, 6],
    ]


def test_run_packs_cleaned_texts_and_removes_intermediate_outputs(
    spark, tmp_path, own_workspace, tokenizer
):
    table(spark, SAMPLE_DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert len(list(own_workspace.iterdir())) == 1
    for doc_id, text in (
        (1, generate_text(1, 200)),
        (5, f"{generate_text(5, 200)}."),
        (6, f"{generate_text(6, 200)}!"),
    ):
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), ID_TYPE
        )
        assert ids.tolist() == [*tokenizer.encode(text).ids, 1]


def test_removes_duplicate_passages_over_fifty_words_regardless_of_byte_length(
    spark, tmp_path
):
    over_fifty_words = " ".join(ascii_letters[:51])
    fifty_words = " ".join(f"w{number}" for number in range(50))
    rows = [
        (1, f"({over_fifty_words})"),
        (2, f"[{over_fifty_words}]"),
        (3, f"({fifty_words})"),
        (4, f"[{fifty_words}]"),
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, rows), str(tmp_path)
    )
    assert sorted(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, "()"),
        (2, "[]"),
        *rows[2:],
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
