import random

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import EDGE_CASE_ROWS
from tests.support import data_dir


@pytest.fixture
def corpus(frame):
    """Build a corpus from (id, text) rows, with extra columns whose names collide with the operators' own."""

    def build_corpus(rows, partitions: int = 3):
        docs_df = frame("doc_id BIGINT, text STRING", list(rows)).repartition(
            partitions
        )
        return docs_df.selectExpr(
            "*",
            *(
                f"'extra' AS {name}"
                for name in ("key", "row", "words", "m", "start", "score")
            ),
        )

    return build_corpus


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture(scope="session")
def sample_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    documents = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist()))


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory, sample_dir):
    """Return a directory of all input tables, with the edge-case rows as documents."""
    return _make_data_dir(
        spark, tmp_path_factory.mktemp("odd"), sample_dir, EDGE_CASE_ROWS, "TRUE"
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory, sample_dir):
    return _make_data_dir(
        spark, tmp_path_factory.mktemp("none"), sample_dir, [], "FALSE"
    )


def _make_data_dir(
    spark, output_dir, sample_dir: str, rows: list, sample_filter: str
) -> str:
    docs_df = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").coalesce(2)
    metadata_exprs = (
        "IF(doc_id % 5 = 0, NULL, 'en') AS lang",
        "string(NULL) AS source",
        "bigint(length(text)) AS n_chars",
    )
    docs_df.selectExpr("*", *metadata_exprs).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    docs_df.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    ).write.parquet(f"{output_dir}/pages.parquet")
    turns_df = docs_df.selectExpr(
        "doc_id AS conv_id", "doc_id % 2 AS turn", "string(NULL) AS role", "text"
    )
    turns_df.write.parquet(f"{output_dir}/conversations.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{name}.parquet").filter(
            sample_filter
        ).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
