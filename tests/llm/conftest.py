import pytest

from crewlens.operators.joins import Lookup
from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), corpora.edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["small_dir", "odd_corpus", "empty_corpus"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_is_small(monkeypatch, like_a_cluster):
    """Force the join strategy used for tables that are too large to broadcast."""
    monkeypatch.setattr(Lookup, "is_small", False)
