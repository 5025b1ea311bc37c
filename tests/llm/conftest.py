import os

import pytest

from tests.llm.corpora import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory) -> str:
    label_rows = [
        (1, 1, 0),
        (4, 0, 1),
        (4, 1, 0),
        (10, None, None),
        (100, 1, 0),
        (None, 1, 1),
    ]
    label_rows += [
        (7, 7, 7),
        *((doc_id, 1, 0) for doc_id in (5, 6, 8, 9, 13, 102, 103, 999)),
    ]
    labels = [dict(zip(("doc_id", "quality", "toxic"), row)) for row in label_rows]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"), make_edge_case_documents(), labels
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("none"), [], [])


@pytest.fixture(params=["sample_data", "awkward_corpus", "empty_corpus"])
def any_corpus(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds the tokenizer files.")
    return os.environ["TOKENIZER_DIR"]
