"""Test data fixtures for the corpus operators."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clickrank.llm.tokenizer import MODEL_FILE, MODEL_DIR_ENV_VAR
from tests.llm.corpora import write_edge_case_tables


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, odd_dir) -> str:
    output_dir = tmp_path_factory.mktemp("empty-corpus")
    for path in Path(odd_dir).iterdir():
        pq.write_table(pq.read_table(path)[:0], output_dir / path.name)
    return str(output_dir)


@pytest.fixture(scope="session", params=["odd", "medium"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def model_file() -> Path:
    if MODEL_DIR_ENV_VAR not in os.environ:
        pytest.fail(f"set {MODEL_DIR_ENV_VAR} to the folder that holds {MODEL_FILE}")
    return Path(os.environ[MODEL_DIR_ENV_VAR]) / MODEL_FILE
