"""Predefined corpus queries, each run over a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapworks.llm import (
    licenses,
    mixing,
    packing,
    search,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from lapworks.llm.corpus import read_table
from lapworks.llm.tokens import tokenizer_path
from lapworks.workspace import create_scratch_folder, materialize_as_parquet

TOKENIZER = "word_bpe_49k.json"
SHARDS = 16
# Hold out a third of the labels from training so they can be used to measure accuracy.
IS_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"
# Short licence phrases whose positions are reported individually.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

_DIGEST_COLUMNS = ["size", "text_crc32"]

# Brute-force DuckDB reference query for `top_inner_products` that scores every pair.
TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS terms
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.terms, v.terms)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 10
"""


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")


def _read_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize documents with `_DIGEST_COLUMNS` instead of `text`, so text is read only once."""
    digests = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return materialize_as_parquet(digests)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component.

    Documents are linked when the Hamming distance between their hashes is at most four.
    """
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id", "lower(lpad(hex(simhash), 16, '0')) AS fingerprint", "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    return docs.withColumn("score", model.score(F.col("text"))).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
    )


def mixture_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule every document in a mixture that downsamples larger-than-average sources."""
    docs = _read_document_digests(spark, data_dir)
    return mixing.schedule_sources(
        docs, mixing.compute_tempered_weights(docs), content=_DIGEST_COLUMNS
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with a summary of generic-rule matches."""
    cache = secret_scan.ScanCache(spark, create_scratch_folder(spark))
    docs = read_table(spark, data_dir, "documents")
    kinds = tuple(rule.kind for rule in secret_scan.GENERIC_RULES)

    def format_spans(findings: str) -> str:
        spans = f"transform({findings}, f -> concat(f.kind, ':', f.start, ':', f.end))"
        return f"array_join({spans}, ',')"

    return secret_scan.find_secrets(docs.select("doc_id", "text"), cache).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, f -> f.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans(f'filter(findings, f -> f.kind IN {kinds})')}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, with positions for the three most common short phrases."""
    scanned = licenses.find_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice.template.isin(*BASE_PHRASES)
    )
    return scanned.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(notices.label)), ',') AS labels",
        "coalesce(array_max(notices.score), 0D) AS score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's location."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.unpack_sequences(
        packing.pack_documents(docs, tokenizer_path(TOKENIZER))
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product matches for each vector whose id is a multiple of 100."""
    vectors = search.quantise_embeddings(read_table(spark, data_dir, "embeddings"))
    return search.find_top_k_matches(vectors.filter("vec_id % 100 = 0"), vectors)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 16 shards, balanced by row count and stratified by source."""
    sharded_docs = sharding.assign_shards(
        _read_document_digests(spark, data_dir), SHARDS, content=_DIGEST_COLUMNS
    )
    return sharded_docs.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )
