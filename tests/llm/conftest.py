"""Fixtures that provide input table directories for the corpus jobs."""

import pytest

from tests.llm.corpora import awkward_corpus, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("awkward_corpus"), **awkward_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
