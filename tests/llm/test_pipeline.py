"""Tests for the pipeline from raw documents to sequences. The insults and credential are fake."""

from collections import Counter

import pytest

import corpus_pipeline
from lapworks.llm.corpus import TABLES, read_table
from lapworks.workspace import materialize_as_parquet
from tests.builders import values, write_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

CLEAN_DOCS = [
    {
        "doc_id": n,
        "text": generate_text(300, n),
        "source": "hot" if n < 120 else f"small{n % 4}",
    }
    for n in range(160)
]
TOXIC_DOCS = [
    {"doc_id": n, "text": f"{generate_text(80, n)} snarfwit"} for n in range(200, 230)
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[150],
    CLEAN_DOCS[150] | {"doc_id": 300},
    {"doc_id": 301, "text": f" {generate_text(300, 151)}"},
]
DOC_WITH_SECRET = {
    "doc_id": 400,
    "text": f"{generate_text(50, 400)} password=made-up-for-a-test",
    "source": "small0",
}
EDGE_CASE_DOCS = [
    {"doc_id": 500 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
]


def tables(input_dir, docs):
    labels = [
        {"doc_id": row["doc_id"], "toxic": int(row in TOXIC_DOCS)} for row in docs[::2]
    ]
    write_file(input_dir / "labels.parquet", TABLES["labels"], labels)
    write_file(input_dir / "documents.parquet", TABLES["documents"], docs)
    return str(input_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output DataFrame, keyed by stage name."""
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        DOC_WITH_SECRET,
        *EDGE_CASE_DOCS,
        {"doc_id": None, "text": generate_text(40, 999)},
    ]
    input_dir = tables(tmp_path_factory.mktemp("corpus"), rows)
    docs = with_clashing_columns(
        read_table(spark, input_dir, "documents"), "toxic", "key", "slot"
    )
    outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs = materialize_as_parquet(stage(spark, docs, input_dir))
    return outputs


def get_dropped_ids(outputs, previous_stage, stage):
    id_counts = [
        Counter(values(outputs[name], "doc_id")) for name in (previous_stage, stage)
    ]
    assert (
        not id_counts[1] - id_counts[0]
        and outputs[stage].dtypes == outputs["input"].dtypes
    )
    return sorted((id_counts[0] - id_counts[1]).elements())


def test_toxicity_stage_drops_only_toxic_documents(after):
    assert get_dropped_ids(after, "input", "toxicity") == [
        row["doc_id"] for row in TOXIC_DOCS
    ]


def test_near_dedup_keeps_one_document_per_group(after):
    assert get_dropped_ids(after, "toxicity", "near_dedup") == [150, 300, 301, 501, 502]


def test_secret_scan_redacts_only_the_secret(after):
    assert get_dropped_ids(after, "near_dedup", "secret_scan") == []
    old_texts, new_texts = (
        set(values(after[name], "text")) for name in ("near_dedup", "secret_scan")
    )
    assert new_texts - old_texts == {f"{generate_text(50, 400)} [REDACTED]"}
    assert after["secret_scan"].filter("NOT n_chars <=> length(text)").isEmpty()


def test_mixing_downsamples_only_the_dominant_source(after):
    dropped_ids = get_dropped_ids(after, "secret_scan", "mixing")
    assert 50 < len(dropped_ids) < 70 and max(dropped_ids) < 120


@pytest.mark.parametrize("hot_weight, kept", [(9.0, 90), (1.0, 10)])
def test_mixing_uses_configured_weights(spark, tmp_path, hot_weight, kept):
    weights = [
        {"source": "hot", "weight": hot_weight},
        {"source": "cold", "weight": 1.0},
    ]
    write_file(
        tmp_path / "weights.parquet", {"source": "string", "weight": "double"}, weights
    )
    session = spark.newSession()
    session.conf.set(corpus_pipeline.WEIGHTS_SETTING, str(tmp_path / "weights.parquet"))
    docs = documents(session, [{"source": "hot"}] * 90 + [{"source": "cold"}] * 10)
    mixed = corpus_pipeline.mix_sources(session, docs, str(tmp_path))
    assert Counter(values(mixed, "source")) == {"hot": kept, "cold": 10}


def test_every_mixed_document_is_packed(after):
    pieces = after["packing"].selectExpr("inline(pieces)").filter("start = 0")
    assert values(pieces, "doc_id") == values(after["mixing"], "doc_id")


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(tmp_path, [])).collect() == []
