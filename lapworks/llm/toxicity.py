"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Abuse reports provide positive labels but no reliable negatives, so no text is assumed to be
clean. The negative risk is estimated as the risk on unlabelled text minus the share that the
class prior attributes to toxic text, and is constrained to be non-negative (Kiryo et al., 2017,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator").

The model is linear in term densities, where terms are words and their prefixes. Weights
are non-negative, so adding benign words cannot cancel out a toxic term.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapworks.functions.clauses import aliased_exprs
from lapworks.llm.batches import (
    MEGABYTE,
    Batches,
    set_default_batch_size,
    slice_by_bytes,
)
from lapworks.operators.ordering import keep_first
from lapworks.session import ship_module_by_value
from lapworks.workspace import materialize_as_parquet

ship_module_by_value(__name__)

THRESHOLD = 0.7
# Fallback class prior, used when there are no negative labels to estimate it from.
DEFAULT_PRIOR = 0.1
STEM_LENGTHS = (3, 5, 7)
# Density is occurrences per DENSITY_WORDS words, capped at MAX_DENSITY. Text length is smoothed
# by ADDED_WORDS, so that a single ambiguous word does not flag a short text as toxic.
DENSITY_WORDS = 200
MAX_DENSITY = 3
ADDED_WORDS = 100
# Minimum log-likelihood ratio for a term to count as more frequent in toxic texts than overall.
MIN_EVIDENCE = 5.0

_SLICE_BYTES = 2 * MEGABYTE


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The first three fields bound the data collected to the driver.

    The L1 penalty is in units of one toxic example's loss, so it weakens with more toxic examples.
    """

    max_toxic: int = 10_000
    max_unlabelled: int = 50_000
    max_terms: int = 8192
    steps: int = 200
    learning_rate: float = 0.2
    l1_penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term weights and a bias, which is the log odds of a text containing none of the terms."""

    terms: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that the whole text is toxic. Null texts are scored as empty."""
        terms = pa.array(self.terms, pa.string())
        weights = np.array(self.weights)
        bias = self.bias

        @F.arrow_udf("double")
        def toxicity_udf(texts: pa.Array) -> pa.Array:
            logits = np.full(len(texts), bias)
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                logits[row_slice] += _compute_term_densities(
                    texts[row_slice], terms
                ).times(weights)
            return pa.array(_sigmoid(logits))

        return toxicity_udf(text)


class SparseFeatures(NamedTuple):
    """A sparse document-term matrix in coordinate (COO) format, with `texts` rows."""

    texts: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.row, self.value * weights[self.term], self.texts)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    prior: float | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on seeded samples of the documents labelled toxic and of all documents.

    `labels` has `doc_id` and `toxic`. Labels of 0 are not used as negative examples; they only help
    estimate `prior`, the fraction of toxic documents, when it is not given. Null labels and null
    ids are ignored, and examples are deduplicated by id. If there are no toxic examples, the
    model scores every text 0.
    """
    set_default_batch_size(docs.sparkSession)
    labels = labels.select("doc_id", "toxic").dropna()
    examples = _sample_examples(docs, labels.filter("toxic = 1"), config)
    num_toxic, num_unlabelled = examples.selectExpr(
        "count_if(toxic)", "count_if(unlabelled)"
    ).first()
    if not num_toxic:
        return ToxicityModel((), (), -math.inf)
    if prior is None:
        [toxic_fraction] = labels.selectExpr("avg(int(toxic = 1))").first()
        prior = toxic_fraction if toxic_fraction < 1 else DEFAULT_PRIOR

    terms = _select_discriminative_terms(
        examples, num_toxic / num_unlabelled, prior, config.max_terms
    )
    features, is_toxic, is_unlabelled = _build_feature_matrix(examples, terms)
    weights, bias = minimise_risk(
        features, len(terms), is_toxic, is_unlabelled, prior, config
    )
    return ToxicityModel(tuple(terms), tuple(weights.tolist()), bias)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below `threshold` unchanged, including duplicates and null texts."""
    return docs.filter(model.score(F.col("text")) < threshold)


def minimise_risk(
    features: SparseFeatures,
    num_terms: int,
    is_toxic: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk under logistic loss with Adam; return weights and bias."""
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    penalty = config.l1_penalty * positive_weights.max()
    params = np.append(np.zeros(num_terms), math.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, num_terms + 1))
    for step in range(1, config.steps + 1):
        logits = features.times(params) + params[-1]
        scores = _sigmoid(logits)
        if np.sum(negative_weights * np.logaddexp(0, logits)) >= 0:
            logit_grads = positive_weights * (scores - 1) + negative_weights * scores
        else:
            # A negative risk on clean text means the model has overfitted the toxic examples.
            logit_grads = -negative_weights * scores
        term_grads = np.bincount(
            features.term, features.value * logit_grads[features.row], num_terms
        )
        gradient = np.append(term_grads + penalty, logit_grads.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        gradient_rms = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        params -= config.learning_rate * first_moment / (1 - 0.9**step) / gradient_rms
        params[:-1] = params[:-1].clip(min=0)
    return params[:-1], float(params[-1])


def _sample_examples(
    docs: DataFrame, toxic_labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample training texts and flag each as `toxic`, `unlabelled` or both."""
    toxic_ids = _sample_ids(toxic_labels, config.max_toxic, config.seed)
    unlabelled_ids = _sample_ids(docs, config.max_unlabelled, config.seed)
    sampled_ids = toxic_ids.withColumn("toxic", F.lit(True)).join(
        unlabelled_ids.withColumn("unlabelled", F.lit(True)), "doc_id", "full"
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids.fillna(False)), "doc_id"
    )
    return materialize_as_parquet(keep_first(texts, ["doc_id"], ["xxhash64(text)"]))


def _sample_ids(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most `limit` ids, prefiltering by hash during the scan to keep the sort small."""
    hash_expr = f"xxhash64({seed}, doc_id)"
    ids = df.select("doc_id").dropna()
    candidate_ids = ids.filter(
        f"pmod({hash_expr}, {max(ids.count(), 1)}L) < {2 * limit}"
    )
    return candidate_ids.distinct().orderBy(F.expr(hash_expr)).limit(limit)


def _select_discriminative_terms(
    examples: DataFrame, size_ratio: float, prior: float, limit: int
) -> list[str]:
    """Return the terms most significantly overrepresented in toxic versus unlabelled examples."""
    counts = (
        examples.mapInArrow(
            _count_terms, "term string, toxic bigint, unlabelled bigint"
        )
        .groupBy("term")
        .agg(*aliased_exprs(found="sum(toxic)", unlabelled="sum(unlabelled)"))
    )
    # Even a term exclusive to toxic texts is expected in the toxic fraction of unlabelled texts.
    expected = f"greatest(unlabelled * {size_ratio}D, found * {prior}D)"
    significant_terms = (
        counts.selectExpr("term", "found", f"{expected} AS expected")
        .filter(f"found * sqrt({prior}D) > expected")
        .selectExpr(
            "term", "found * ln(found / expected) - found + expected AS evidence"
        )
        .filter(f"evidence > {MIN_EVIDENCE}")
    )
    return [
        row.term
        for row in significant_terms.orderBy(F.desc("evidence"), "term").take(limit)
    ]


def _count_terms(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            chunk = batch[row_slice]
            row_idx, word_idx, words = _tokenize(chunk["text"])
            for word_forms in _iter_words_and_stems(words):
                dict_encoded = word_forms.dictionary_encode()
                occurrences = _count_occurrences(
                    len(chunk),
                    row_idx,
                    dict_encoded.indices.fill_null(-1).to_numpy()[word_idx],
                )
                doc_freqs = {
                    name: np.bincount(
                        occurrences.term[np.asarray(chunk[name])[occurrences.row]],
                        minlength=len(dict_encoded.dictionary),
                    )
                    for name in ("toxic", "unlabelled")
                }
                yield pa.record_batch({"term": dict_encoded.dictionary, **doc_freqs})


def _build_feature_matrix(
    examples: DataFrame, terms: list[str]
) -> tuple[SparseFeatures, np.ndarray, np.ndarray]:
    vocabulary = pa.array(terms, pa.string())

    def extract_features(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                num_texts, row_idx, term_idx, values = _compute_term_densities(
                    batch["text"][row_slice], vocabulary
                )
                offsets = np.searchsorted(row_idx, np.arange(num_texts + 1))
                chunk = batch[row_slice].drop_columns("text")
                chunk = chunk.append_column(
                    "term", pa.ListArray.from_arrays(offsets, term_idx)
                )
                yield chunk.append_column(
                    "value", pa.ListArray.from_arrays(offsets, values)
                )

    output_schema = (
        examples.drop("text").schema.toDDL()
        + ", term array<bigint>, value array<double>"
    )
    table = (
        examples.mapInArrow(extract_features, output_schema).toArrow().sort_by("doc_id")
    )
    row_idx = pc.list_parent_indices(table["term"]).to_numpy()
    term_idx, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("term", "value")
    )
    features = SparseFeatures(len(table), row_idx, term_idx, values)
    return features, table["toxic"].to_numpy(), table["unlabelled"].to_numpy()


def _compute_term_densities(texts: pa.Array, terms: pa.Array) -> SparseFeatures:
    row_idx, word_idx, words = _tokenize(texts)
    term_idx = [
        pc.index_in(word_forms, terms).fill_null(-1).to_numpy()[word_idx]
        for word_forms in _iter_words_and_stems(words)
    ]
    counts = _count_occurrences(
        len(texts), np.tile(row_idx, len(term_idx)), np.concatenate(term_idx)
    )
    density = (
        counts.value * DENSITY_WORDS / (np.bincount(row_idx)[counts.row] + ADDED_WORDS)
    )
    return counts._replace(value=density.clip(max=MAX_DENSITY))


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return each word's row index and dictionary index, plus the dictionary of distinct words."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    dict_encoded = word_lists.flatten().cast(pa.string()).dictionary_encode()
    return (
        pc.list_parent_indices(word_lists).to_numpy(),
        dict_encoded.indices.to_numpy(),
        dict_encoded.dictionary,
    )


def _iter_words_and_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the words, then their stems of each length. Stems end in '-'; short words give null."""
    yield words
    lengths = pc.utf8_length(words)
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "", "-"
        )
        yield pc.if_else(pc.greater(lengths, length), stems, None)


def _count_occurrences(
    num_texts: int, row_idx: np.ndarray, term_idx: np.ndarray
) -> SparseFeatures:
    """Count each term's occurrences per row, sorted by row. Negative term indices are skipped."""
    in_vocabulary = term_idx >= 0
    pairs, counts = np.unique(
        row_idx[in_vocabulary] << 32 | term_idx[in_vocabulary], return_counts=True
    )
    return SparseFeatures(num_texts, pairs >> 32, pairs & 0xFFFFFFFF, counts)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
