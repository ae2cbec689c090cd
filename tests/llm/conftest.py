"""Shared fixtures for the corpus tests."""

import pytest

from ledgerloom.llm.corpus import CORPUS_SCHEMAS
from ledgerloom.sources.tables import literal_table


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in CORPUS_SCHEMAS.items():
        literal_table(spark, [], schema).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)
