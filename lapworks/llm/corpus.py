"""Schemas and reader for the corpus tables, stored in one directory as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lapworks.sources.inputs import input_path, read_parquet

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<double>"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `TABLES` with its declared schema."""
    return read_parquet(spark, input_path(data_dir, name), TABLES[name])
