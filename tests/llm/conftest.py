"""Fixtures that provide test documents as DataFrames and data directories."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, make_edge_case_documents

LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
EMBEDDINGS = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})


@pytest.fixture(scope="session")
def docs(spark):
    """Return a factory that builds a documents DataFrame from texts or dicts."""
    return lambda rows: spark.createDataFrame(documents(rows))


@pytest.fixture(scope="session")
def corpus_folders(tmp_path_factory, data_root):
    """Map dataset names to directories for the sample, edge-case and empty datasets."""
    vectors = [
        [0.5, -0.01],
        None,
        [float("nan"), 1],
        [None, 1],
        [float("inf"), 0],
        [0.5, -0.01],
        [0, 0],
    ] * 9
    edge_case_tables = {
        "documents": make_edge_case_documents(),
        "labels": pa.table(
            {"doc_id": [0, 14, 15, 999], "quality": [1] * 4, "toxic": [1, 0, None, 1]},
            LABELS,
        ),
        "embeddings": pa.table(
            {"vec_id": range(-20, len(vectors) - 20), "embedding": vectors}, EMBEDDINGS
        ),
    }
    data_dirs = {"sample": str(data_root / "sf0.001")}
    for name, row_limit in {"odd": None, "empty": 0}.items():
        data_dirs[name] = str(tmp_path_factory.mktemp(name))
        for table_name, table in edge_case_tables.items():
            pq.write_table(
                table.slice(0, row_limit), f"{data_dirs[name]}/{table_name}.parquet"
            )
    return data_dirs
