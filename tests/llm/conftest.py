import os

import pytest
from tokenizers import Tokenizer

from wakeline.llm.vocabulary import DEFAULT_FILE, Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir) -> list[tuple[int, str]]:
    return list(
        map(
            tuple,
            spark.read.parquet(f"{sample_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )
