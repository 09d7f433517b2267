import pytest

from paymart.llm.blocks import BLOCK_BYTES_SETTING, FAN_OUT_SETTING
from tests.llm import corpora
from tests.support import session_settings, read_table_rows


@pytest.fixture
def cramped(harsh):
    """The `harsh` session with small blocks and a low fan-out, forcing a multi-stage shuffle to the shards."""
    with session_settings(harsh, {BLOCK_BYTES_SETTING: "20000", FAN_OUT_SETTING: "3"}):
        yield harsh


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        corpora.edge_case_documents(),
        corpora.edge_case_turns(),
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return corpora.write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [])


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus(request):
    """Return a session, data directory and documents for each corpus. The edge-case corpus uses `cramped`."""
    session = request.getfixturevalue(
        "cramped" if request.param == "odd_corpus_dir" else "spark"
    )
    folder = request.getfixturevalue(request.param)
    return session, folder, read_table_rows(folder, "documents")
