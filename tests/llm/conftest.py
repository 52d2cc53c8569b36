from __future__ import annotations

import pytest

from ridecast.storage.workspace import materialize
from tests.llm.corpus import make_df, make_edge_case_rows


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return materialize(make_df(spark, rows))


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def corpus_dir(docs, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
