"""Fixtures for the corpus jobs."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from strainscope.llm.tokens import DEFAULT_VOCABULARY


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token id."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture
def folder_of(tmp_path):
    """Return a function that writes DataFrames as named Parquet tables and returns their directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_tables
