import pytest

from ratebook.llm import substring_dedup, words
from tests.llm.corpora import create_documents_df


@pytest.fixture
def small_steps(monkeypatch):
    """Reduce the batch size so tasks process multiple batches, as they do on large inputs."""
    for module in (words, substring_dedup):
        monkeypatch.setattr(module, "STEP_BYTES", 8_000)


@pytest.fixture
def no_documents(spark):
    return create_documents_df(spark, [])
