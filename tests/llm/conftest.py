import os
from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from eventlens.llm import tables
from eventlens.llm.queries import TOKENIZER
from eventlens.llm.vocabulary import Vocabulary, tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Directory containing 1,000 documents with labels, pages and embeddings."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary(tokenizer_path(TOKENIZER))


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(TOKENIZER))


@pytest.fixture
def no_broadcasts(monkeypatch, small_parts) -> None:
    """Force every lookup to use the salted shuffle join meant for large tables."""
    monkeypatch.setattr(tables, "_BROADCAST_ROWS", -1)


@pytest.fixture
def many_tasks(spark) -> Iterator[None]:
    """Disable AQE partition coalescing so that small test partitions aren't merged into one."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
