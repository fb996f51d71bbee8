"""Detect licence notices using a positional index of their rarest words.

For each template, the index stores the two mandatory words with the highest inverse document
frequency (IDF) and their positions in the template. Each occurrence of an indexed word gives a
candidate start position. Candidates shared by both words are verified against all mandatory phrases
and scored on the remaining words. Only mandatory words are indexed, so no notice is missed.

The implementation uses only built-in SQL functions. The index is as small as the templates and is
embedded in the query plan, so no texts or word positions are shuffled.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of a-z, digits and non-ASCII characters. The JVM matches this character
# class several times faster than the negated class of separators.
WORD_PATTERN = "[a-z0-9\x80-\U0010ffff]+"

# The only non-ASCII character that lowercases to an ASCII letter, and its placeholder.
_KELVIN = "\N{KELVIN SIGN}"
_NOT_A_K = "\N{CIRCLED LATIN SMALL LETTER K}"
_INDEX_TYPE = "map<string, array<struct<template: bigint, position: bigint>>>"
_TEMPLATE_TYPE = """struct<
    name: string, label: string,
    words: array<struct<word: string, position: int, is_mandatory: boolean, share: double>>>"""


class TemplateWord(NamedTuple):
    """A word in a template, with its position relative to the first mandatory word."""

    word: str
    position: int
    is_mandatory: bool


@dataclass(frozen=True)
class Template:
    """The standard wording of a licence notice, with mandatory phrases in square brackets."""

    label: str
    wording: str

    @property
    def name(self) -> str:
        """The mandatory words, joined by spaces."""
        return " ".join(word.word for word in self.words if word.is_mandatory)

    @property
    def words(self) -> list[TemplateWord]:
        """All words in order."""
        parts = enumerate(re.split(r"[][]", self.wording.lower()))
        tokens = [
            (word, n % 2 == 1)
            for n, part in parts
            for word in re.findall(WORD_PATTERN, part)
        ]
        start = next(
            (pos for pos, (_, mandatory) in enumerate(tokens) if mandatory), None
        )
        if start is None:
            raise ValueError(f"no phrase is mandatory in {self.wording!r}")
        return [
            TemplateWord(word, pos - start, mandatory)
            for pos, (word, mandatory) in enumerate(tokens)
        ]


# Short statements and the opening words of the standard notices of common licences.
TEMPLATES = (
    Template("mit", "Released [under the MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of "
        "[this software] and associated documentation files",
    ),
    Template("apache-2", "Licensed under the [Apache License, Version 2].0"),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc", "[Creative Commons Attribution-NonCommercial] 4.0 International"
    ),
    Template("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike] 4.0 International"),
    Template("cc-by", "Licensed under [CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc0", "[CC0 1.0] Universal Public Domain Dedication"),
    Template("gpl-2", "Licensed under the [GNU General Public License, version 2]"),
    Template("gpl-3", "Licensed under the [GNU General Public License, version 3]"),
    *(
        Template(
            f"gpl-{version}",
            "under the terms of the [GNU General Public License] as published by the Free "
            f"Software Foundation, either [version {version}] of the License",
        )
        for version in (2, 3)
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template("agpl", "under the terms of the [GNU Affero General Public License]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "unlicense", "[free and unencumbered software] released into the public domain"
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
)


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words. Only A-Z lowercase to ASCII; null gives an empty array."""
    lowered = F.lower(F.replace(text, F.lit(_KELVIN), F.lit(_NOT_A_K)))
    return F.regexp_extract_all(F.coalesce(lowered, F.lit("")), F.lit(WORD_PATTERN), 0)


def compute_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word over all rows."""
    vocabulary = sorted(
        {word.word for template in templates for word in template.words}
    )
    doc_terms = F.array_intersect(
        tokenize_words(F.col("text")), _typed_literal(vocabulary, "array<string>")
    )
    # The empty string is never a token, so appending it to each row gives the total row count.
    terms_df = docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
    doc_freq = defaultdict(int, terms_df.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + doc_freq[""]) / (1 + doc_freq[word]))
        for word in vocabulary
    }


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add `n_words`, the word count of `text`, and `notices`, its licence notices in text order.

    Each notice has the zero-based index of its first mandatory `word`, the `template` name, its
    `label`, and a `score`: the IDF-weighted fraction of template words found at their expected
    positions. Pass a precomputed `idf` to avoid an extra scan. Null and empty texts have no words
    or notices. Rows are processed independently, including duplicates, and existing `n_words` and
    `notices` columns are replaced.
    """
    idf = idf or compute_idf(docs, templates)

    def scan_words(words: Column) -> Column:
        notices = _verify_candidates(
            words, _find_candidates(words, templates, idf), templates, idf
        )
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"), notices.alias("notices")
        )

    # Use a generator so the scan runs once per row regardless of downstream projections or filters.
    scan_result = F.inline(
        F.transform(F.array(tokenize_words(F.col("text"))), scan_words)
    )
    return docs.drop("n_words", "notices").select("*", scan_result)


def _find_candidates(
    words: Column, templates: Sequence[Template], idf: Mapping[str, float]
) -> Column:
    """Return the start positions at which both of a template's rarest mandatory words match.

    Each is encoded as `start * len(templates) + template_idx`, because Spark intersects numeric
    arrays in linear time but struct arrays in quadratic time.
    """
    rarest = defaultdict(list)
    second_rarest = defaultdict(list)
    for template_idx, template in enumerate(templates):
        mandatory = [word for word in template.words if word.is_mandatory]
        anchors = sorted(mandatory, key=lambda word: -idf[word.word])[:2]
        for postings, word in ((rarest, anchors[0]), (second_rarest, anchors[-1])):
            postings[word.word].append(
                {"template": template_idx, "position": word.position}
            )

    def probe_index(positions: Column, postings: Mapping[str, list]) -> Column:
        index = _typed_literal(postings, _INDEX_TYPE)

        def lookup_candidates(pos: Column) -> Column:
            matches = F.coalesce(F.try_element_at(index, F.get(words, pos)), F.array())
            return F.transform(
                matches, lambda p: (pos - p.position) * len(templates) + p.template
            )

        return F.flatten(F.transform(positions, lookup_candidates))

    index_terms = sorted({*rarest, *second_rarest})
    positions = F.array_compact(
        F.transform(words, lambda word, pos: F.when(word.isin(index_terms), pos))
    )
    return _bind_once(
        positions,
        lambda hits: F.array_intersect(
            probe_index(hits, rarest), probe_index(hits, second_rarest)
        ),
    )


def _verify_candidates(
    words: Column,
    candidates: Column,
    templates: Sequence[Template],
    idf: Mapping[str, float],
) -> Column:
    """Return a scored notice for each candidate whose mandatory words all match by position."""
    lookup = _typed_literal(
        [_template_to_dict(t, idf) for t in templates], f"array<{_TEMPLATE_TYPE}>"
    )

    def verify_candidate(candidate: Column) -> Column:
        template = F.get(lookup, F.pmod(candidate, len(templates)).cast("int"))
        start = F.floor(candidate / len(templates))

        def is_missing(word: Column) -> Column:
            return ~F.get(words, (start + word.position).cast("int")).eqNullSafe(
                word.word
            )

        def build_notice(missing_words: Column) -> Column:
            score = F.aggregate(
                missing_words, F.lit(1.0), lambda acc, word: acc - word.share
            )
            notice = F.struct(
                start.alias("word"),
                template["name"].alias("template"),
                template.label.alias("label"),
                score.alias("score"),
            )
            return F.when(
                ~F.exists(missing_words, lambda word: word.is_mandatory), notice
            )

        return _bind_once(F.filter(template.words, is_missing), build_notice)

    return F.array_compact(F.transform(F.sort_array(candidates), verify_candidate))


def _template_to_dict(template: Template, idf: Mapping[str, float]) -> dict:
    total_idf = sum(idf[word.word] for word in template.words)
    words = [
        word._asdict() | {"share": idf[word.word] / total_idf}
        for word in template.words
    ]
    return {"name": template.name, "label": template.label, "words": words}


def _typed_literal(value: object, ddl: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), ddl)


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it."""
    return F.transform(F.array(value), body)[0]
