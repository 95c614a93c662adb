"""Shared corpus and tokenizer fixtures."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tagtide.llm import jobs
from tests.llm.corpus import make_documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(make_documents(spark, make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def sample_labels(sample_dir):
    return pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="session")
def tokenizer_file(tokenizer_dir):
    return jobs.tokenizer_path(jobs.WORD_TOKENIZER, tokenizer_dir)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a reference encoder that maps a whole text to token ids using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tuple(
        tokenizer.encode(text or "", add_special_tokens=False).ids
    )
