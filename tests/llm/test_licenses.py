"""Tests for the licence index, checked against a brute-force sliding-window template search."""

import random
import re

import pytest

from lapworks.llm import licenses
from lapworks.llm.corpus import TABLES
from lapworks.llm.queries import license_notices
from tests.builders import values, write_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_worker,
    stored,
    with_clashing_columns,
)

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MANDATORY_TEMPLATE_WORDS = [
    (t.label, [word for word in t.words if word.is_mandatory])
    for t in licenses.TEMPLATES
]


def plain_row(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    words_by_position = dict(enumerate(words))
    labels = {
        label
        for label, mandatory_words in MANDATORY_TEMPLATE_WORDS
        for start in (
            i
            for i, word in words_by_position.items()
            if word == mandatory_words[0].word
        )
        if all(
            words_by_position.get(start + word.position) == word.word
            for word in mandatory_words
        )
    }
    starts = [start for start, _ in matches]
    base_labels = ",".join(sorted({label for _, label in matches}))
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        len(words),
        len(matches),
        *start_bounds,
        base_labels,
        ",".join(sorted(labels)),
    )


def test_query_matches_brute_force_search_and_uses_no_python_worker(
    spark, data_dir, tmp_path
):
    parts = [
        "under the",
        "MIT",
        "mİt",
        "license",
        "License,",
        "apache license",
        "version 2",
        "é",
    ]
    parts += ["CC", "by-nc", "BY_SA", "2.0", "all rights\nreserved", "🏁"]
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(parts, k=rng.randint(1, 200))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [row["text"] for row in stored(data_dir, "documents")] + [
        "cc by nc " * 20_000
    ]
    write_file(
        tmp_path / "documents.parquet",
        TABLES["documents"],
        [{"text": t} for t in texts],
    )
    result = license_notices(spark, str(tmp_path))
    actual = values(result, *result.columns)
    assert [row[1:-1] for row in actual] == list(map(plain_row, texts))
    assert all(0 < score <= 1 if labels else score == 0 for *_, labels, score in actual)
    assert not uses_python_worker(result)


def test_every_template_matches_its_own_text_with_full_score(spark):
    docs = documents(spark, [template.wording for template in licenses.TEMPLATES])
    actual = values(
        licenses.find_licenses(docs), "doc_id", "notices.label", "notices.score"
    )
    assert [row[1:] for row in actual] == [
        ([t.label], [1.0]) for t in licenses.TEMPLATES
    ]


def test_phrases_must_match_at_template_offsets_and_rare_words_have_higher_weight(
    spark,
):
    template = licenses.Template("own", "the [house rules] of zanzibar [apply]")
    texts = [
        "the house rules of somewhere apply",
        "x the house rules for zanzibar apply",
        "the house rules of old zanzibar apply",
        "apply the rules of the house",
    ]
    result = licenses.find_licenses(documents(spark, texts), [template])
    [missing_rare], [missing_common], shifted, reordered = dict(
        values(result, "doc_id", "notices")
    ).values()
    assert (missing_rare.word, missing_common.word, shifted, reordered) == (
        1,
        2,
        [],
        [],
    )
    assert missing_rare.score < missing_common.score < 1


def test_non_ascii_homoglyphs_do_not_match_ascii_letters(spark):
    docs = documents(spark, ["KEEP IT", "\N{KELVIN SIGN}EEP IT", "KEEP İT"])
    result = licenses.find_licenses(docs, [licenses.Template("own", "[keep it]")])
    actual = values(result, "doc_id", "n_words", "size(notices)")
    assert actual == [(1, 2, 1), (2, 2, 0), (3, 2, 0)]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    docs = documents(spark, [{"doc_id": None, "text": "CC BY-NC"}] * 2)
    result = licenses.find_licenses(
        with_clashing_columns(docs, "word", "words", "N_WORDS")
    )
    assert (
        values(result, "n_words", "notices.label", "word.kept")
        == [(3, ["cc-by-nc"], 1)] * 2
    )
    assert licenses.find_licenses(docs.limit(0)).collect() == []


def test_rejects_template_without_mandatory_phrase(spark):
    with pytest.raises(ValueError, match="mandatory"):
        licenses.find_licenses(
            documents(spark, []), [licenses.Template("vague", "some words")]
        )
