import os

import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Edge-case documents with conflicting column names, read from multiple Parquet files."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    made_up.with_clashing_columns(
        made_up.documents(spark, made_up.EDGE_CASE_ROWS)
    ).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    """An empty documents table, read from Parquet."""
    path = str(tmp_path_factory.mktemp("none") / "documents.parquet")
    made_up.documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)
