"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves the `documents` schema.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--weights WEIGHTS]
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks.llm import mixing, packing, secret_scan, simhash, toxicity
from lapworks.llm.corpus import read_table
from lapworks.llm.queries import TOKENIZER, read_training_labels
from lapworks.llm.tokens import tokenizer_path
from lapworks.session import build_session
from lapworks.workspace import create_scratch_folder, materialize_as_parquet

# Directory for the secret scan cache, so that later runs scan only new texts.
SCAN_CACHE_SETTING = "spark.lapworks.secretLedger"
# Path to a Parquet table of the target mixture `weight` per `source`. Weights need not sum to 1.
WEIGHTS_SETTING = "spark.lapworks.sourceWeights"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on `docs` and drop flagged rows. Keep all if no labels are toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`, preserving all rows and null texts."""
    cache_dir = spark.conf.get(SCAN_CACHE_SETTING, None) or create_scratch_folder(spark)
    redacted = secret_scan.redact_secrets(docs, secret_scan.ScanCache(spark, cache_dir))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by the configured weights until one is exhausted, dropping the rest.

    If no weights are configured, sources above the mean size are downsampled. A null source is
    treated as a separate source.
    """
    weights_path = spark.conf.get(WEIGHTS_SETTING, None)
    weights = (
        spark.read.parquet(weights_path)
        if weights_path
        else mixing.compute_tempered_weights(docs)
    )
    return mixing.mix_sources(docs, weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per 2,048-token sequence. A null or empty text yields only an EOS token."""
    return packing.pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in order, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences as Parquet")
    parser.add_argument(
        "--weights", help="Parquet table of each source and its target weight"
    )
    arguments = parser.parse_args()
    settings = {WEIGHTS_SETTING: arguments.weights} if arguments.weights else {}
    run(build_session(settings=settings), arguments.tables).write.parquet(
        arguments.output
    )
