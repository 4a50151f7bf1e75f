import pyarrow.parquet as pq
import pytest

from turnout.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from turnout.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_vocabulary():
    return str(resolve_tokenizer_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_vocabulary():
    return str(resolve_tokenizer_path(WORD_VOCABULARY))


@pytest.fixture(scope="session")
def sample_corpus(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def sample_documents(sample_corpus):
    return pq.read_table(f"{sample_corpus}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_pages(sample_corpus):
    return pq.read_table(f"{sample_corpus}/pages.parquet").to_pylist()
