import pytest

from tests.llm.corpora import make_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory):
    """Return the path to a dataset of edge-case documents with unique, non-null ids."""
    rows_by_id = {row[0]: row for row in make_edge_case_rows() if row[0] is not None}
    return write_tables(tmp_path_factory.mktemp("odd-corpus"), rows_by_id.values())


@pytest.fixture(params=["typical_dir", "odd_corpus_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
