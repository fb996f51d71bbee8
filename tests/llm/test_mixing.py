"""Tests for Pfair source mixing against a slot-by-slot reference scheduler."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from lapworks.llm import mixing
from lapworks.llm.queries import mixture_schedule
from tests.builders import frame, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_as_dicts,
    uses_python_worker,
    with_clashing_columns,
)
from tests.plans import get_shuffle_columns


def corpus(spark, sizes):
    return documents(
        spark, [{"source": name} for name, size in sizes.items() for _ in range(size)]
    )


def make_weights_df(spark, weights):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return frame(spark, {"source": "string", "weight": "double"}, rows)


def normalize_weights(weights):
    return {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }


def earliest_deadline_first(shares, block_counts):
    served = dict.fromkeys(sorted(shares), 0)
    while True:
        slot = sum(served.values())
        released = [
            name for name in served if math.floor(served[name] / shares[name]) <= slot
        ]
        source = min(
            released, key=lambda name: math.ceil((served[name] + 1) / shares[name])
        )
        if served[source] == block_counts[source]:
            return
        served[source] += 1
        yield source


def compute_max_deviation(source_order, shares):
    served, max_deviation = Counter(), 0
    for slots, source in enumerate(source_order, 1):
        served[source] += 1
        max_deviation = max(
            max_deviation,
            *(abs(served[name] - slots * shares[name]) for name in shares),
        )
    return max_deviation


@pytest.mark.parametrize("block_rows", [1, 3])
def test_schedule_is_earliest_deadline_first_within_one_block_of_target(
    scattered_spark, block_rows
):
    """Without release times, the highest-weight source would run far ahead of its target share."""
    weights = {"heavy": 10, "mid": 3} | {f"light{number}": 1 for number in range(7)}
    sizes = {name: 12 * weight + len(name) for name, weight in weights.items()}
    schedule = mixing.schedule_sources(
        corpus(scattered_spark, sizes),
        make_weights_df(scattered_spark, weights),
        mixing.MixingConfig(block_rows, frame_slots=40),
    )
    rows = sorted(collect_as_dicts(schedule), key=lambda row: row["position"])
    assert len({row["position"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)

    shares = {name: Fraction(weight, 20) for name, weight in weights.items()}
    block_counts = {name: math.ceil(size / block_rows) for name, size in sizes.items()}
    source_by_slot = {row["slot"]: row["source"] for row in rows if row["is_selected"]}
    assert source_by_slot == dict(
        enumerate(earliest_deadline_first(shares, block_counts))
    )
    assert compute_max_deviation(source_by_slot.values(), shares) < 1


def test_tempering_downsamples_dominant_source_regardless_of_partitioning(
    spark, scattered_spark
):
    sizes = {"hot": 400, "a": 25, "b": 25, "c": 25, None: 25}
    mixtures = [
        collect_as_dicts(
            mixing.mix_sources(docs, mixing.compute_tempered_weights(docs))
        )
        for docs in (
            corpus(spark, sizes),
            corpus(scattered_spark, sizes).repartition(5),
        )
    ]
    assert mixtures[0] == mixtures[1]
    assert Counter(row["source"] for row in mixtures[0][:300]) == sizes | {"hot": 200}
    assert len(mixtures[0]) <= 302


def test_low_weight_sources_do_not_truncate_mixture(spark):
    long_tail_sizes = {"big": 50} | {f"tiny{number}": 1 for number in range(50)}
    for sizes in (long_tail_sizes, {"big": 99, "lone": 1}):
        docs = corpus(spark, sizes)
        weights = make_weights_df(spark, sizes)
        assert (
            mixing.mix_sources(
                docs, weights, mixing.MixingConfig(frame_slots=10)
            ).count()
            == 100
        )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        *[{"doc_id": None, "source": "twin"}] * len(EDGE_CASE_TEXTS),
    ]
    rows += [{"source": name} for name in ("unlisted", "zero", "nan", "null")]
    docs = with_clashing_columns(
        documents(spark, rows), "slot", "lane", "doc", "original", "count"
    )
    edge_case_weights = {
        None: 1,
        "twin": 1,
        "absent": 5,
        "zero": 0,
        "nan": math.nan,
        "null": None,
    }
    weights = make_weights_df(spark, edge_case_weights)
    schedule = mixing.schedule_sources(docs, weights)
    assert values(schedule, "slot") == [*range(2 * len(EDGE_CASE_TEXTS)), *[None] * 4]
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.dtypes == docs.dtypes and mixed.count() == 2 * len(EDGE_CASE_TEXTS)
    assert mixing.mix_sources(docs.limit(0), weights).collect() == []


def test_query_schedules_all_documents_without_python_workers(spark, data_dir):
    schedule = mixture_schedule(spark, data_dir)
    rows = sorted(collect_as_dicts(schedule), key=lambda row: row["slot"])
    selected = [row for row in rows if row["is_selected"]]
    assert len({row["doc_id"] for row in rows}) == 1000 and not uses_python_worker(
        schedule
    )
    assert [row["slot"] for row in selected] == list(range(len(selected))) != []
    shares = {row["source"]: row["weight"] for row in rows}
    assert compute_max_deviation([row["source"] for row in selected], shares) < 1


def test_coprime_weights_do_not_drift(spark):
    weights = {"web": 7919, "books": 2003, "code": 997, "rare": 5}
    docs = corpus(spark, {name: 2 * weight for name, weight in weights.items()})
    source_order = [
        row["source"]
        for row in collect_as_dicts(
            mixing.mix_sources(docs, make_weights_df(spark, weights))
        )
    ]
    assert compute_max_deviation(source_order, normalize_weights(weights)) < 1
    assert len(source_order) == 2 * sum(weights.values())


@pytest.mark.parametrize("seed", range(3))
def test_independently_scheduled_frames_match_global_schedule(scattered_spark, seed):
    rng = random.Random(seed)
    weights = {
        f"s{n}": rng.choice([11, 13, 17, 19, 83, 307])
        for n in range(rng.randint(8, 14))
    }
    sizes = {name: 3 * weight + 1 for name, weight in weights.items()}
    shares = normalize_weights(weights)
    config = mixing.MixingConfig(frame_slots=math.ceil(1 / min(shares.values())))
    docs = corpus(scattered_spark, sizes)
    mixed = collect_as_dicts(
        mixing.mix_sources(docs, make_weights_df(scattered_spark, weights), config)
    )
    assert [row["source"] for row in mixed] == list(
        earliest_deadline_first(shares, sizes)
    )


def test_low_weight_sources_keep_their_share_without_affecting_others(spark):
    weights = {"a": 211, "b": 97, "c": 53, "light": 3, "lighter": 1}
    docs = corpus(spark, {"a": 2110, "b": 970, "c": 530, "light": 100, "lighter": 400})
    mixed = mixing.mix_sources(
        docs, make_weights_df(spark, weights), mixing.MixingConfig(frame_slots=7)
    )
    source_order = [row["source"] for row in collect_as_dicts(mixed)]
    shares = normalize_weights(weights)
    assert Counter(source_order) == {
        name: 10 * weight for name, weight in weights.items()
    }
    assert compute_max_deviation(source_order, shares) < 1
    assert source_order == list(
        earliest_deadline_first(shares, Counter(values(docs, "source")))
    )


def test_preserves_shares_across_thousands_of_unequal_sources(spark):
    sizes = {f"small{n}": 2 for n in range(3800)} | {f"large{n}": 9 for n in range(200)}
    weights = {name: 2 if size == 9 else 1 for name, size in sizes.items()}
    schedule = mixing.schedule_sources(
        corpus(spark, sizes), make_weights_df(spark, weights)
    )
    rows = collect_as_dicts(schedule)
    shares = normalize_weights(weights)
    for row in rows:
        share = shares[row["source"]]
        assert row["weight"] == pytest.approx(float(share))
        assert row["release"] == math.floor(row["block"] / share) <= row["slot"]
        assert row["deadline"] == math.ceil((row["block"] + 1) / share) > row["slot"]
    selected = [row for row in rows if row["is_selected"]]
    assert sorted(row["slot"] for row in selected) == list(range(len(selected)))
    assert Counter(row["source"] for row in selected) == {
        name: min(size, 5) for name, size in sizes.items()
    }


@pytest.mark.parametrize("seed", range(3))
def test_blocks_pending_across_frames_follow_earliest_deadline_first(
    scattered_spark, seed
):
    rng = random.Random(seed)
    weights = {
        f"s{n}": rng.choice([1, 2, 3, 7, 19, 83, 307])
        for n in range(rng.randint(8, 30))
    }
    sizes = {name: 3 * weight + rng.randint(0, 9) for name, weight in weights.items()}
    docs = corpus(scattered_spark, sizes)
    config = mixing.MixingConfig(frame_slots=5)
    rows = collect_as_dicts(
        mixing.schedule_sources(docs, make_weights_df(scattered_spark, weights), config)
    )
    source_by_slot = {row["slot"]: row["source"] for row in rows if row["is_selected"]}
    assert source_by_slot == dict(
        enumerate(earliest_deadline_first(normalize_weights(weights), sizes))
    )
    assert len({row["slot"] for row in rows}) == len(rows) == sum(sizes.values())
    assert all(row["release"] <= row["slot"] < row["deadline"] for row in rows)


def test_sparse_schedule_does_not_materialize_empty_slots(spark):
    docs = corpus(spark, {"a": 5, "b": 3})
    weights = make_weights_df(spark, {"a": 10**12 - 1, "b": 1})
    low_weight_df = mixing.schedule_sources(docs, weights).filter("source = 'b'")
    assert values(low_weight_df, "release", "slot") == [
        (0, 6),
        (10**12, 10**12),
        (2 * 10**12, 2 * 10**12),
    ]


def test_negligible_weight_selects_no_rows_and_does_not_overflow(spark):
    docs = corpus(spark, {"a": 5, "b": 3})
    weights = make_weights_df(spark, {"a": 1e200, "b": 1e-200})
    schedule = mixing.schedule_sources(
        docs, weights, mixing.MixingConfig(block_rows=100_000)
    )
    assert values(schedule, "position", "is_selected") == [
        *((position, True) for position in range(5)),
        *[(None, False)] * 3,
    ]


def test_scheduling_shuffles_documents_once(scattered_spark):
    docs = corpus(scattered_spark, {"a": 5, "b": 3})
    schedule = mixing.schedule_sources(docs, mixing.compute_tempered_weights(docs))
    assert sum("doc" in columns for columns in get_shuffle_columns(schedule)) == 1
