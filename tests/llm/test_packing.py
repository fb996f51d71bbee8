"""Tests for sequence packing, verified by reconstructing documents from the packed sequences."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lapworks.llm import tokens
from lapworks.llm.packing import (
    PackingConfig,
    Piece,
    pack_best_fit,
    merge_windows,
    pack_documents,
)
from lapworks.llm.queries import TOKENIZER, packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_as_dicts,
    stored,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>a<|startoftext|> 's 1234 \N{COMBINING TILDE}n",
    "Not special: <|EndOfText|>",
    "IT'S so.,. And,'s x.y 1.5, é. J\N{COMBINING CARON} I\N{COMBINING DOT ABOVE}",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def make_pieces(lengths):
    return [
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_window_layout(windows):
    return [
        [(piece.doc_id, len(piece.ids)) for piece in window.pieces]
        for window in windows
    ]


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("max_words", [3, 10**6])
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, name, max_words):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", max_words)
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(name))
    encoder = tokens.Encoder(tokenizer.to_str())
    texts = pa.array(TEXTS)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    for batch in (slice(0, 1), slice(5, 9), slice(None)):
        assert [ids.tolist() for ids in encoder.encode(texts[batch])] == expected[batch]


def test_random_unicode_encoding_matches_reference_tokenizer(plain_ids):
    rng = random.Random(1)
    common_symbols = [*"aAsSzZ'.,<|> \n\t1", "'LL", "<|endoftext|>"]
    alphabet = common_symbols * 1000 + list(map(chr, range(0x3200)))
    texts = ["".join(rng.choices(alphabet, k=12)) for _ in range(20_000)]
    encoder = tokens.Encoder(
        Path(tokens.tokenizer_path(TOKENIZER)).read_text(encoding="utf-8")
    )
    assert [[*ids, 1] for ids in encoder.encode(pa.array(texts))] == list(
        map(plain_ids, texts)
    )


def test_best_fit_uses_tightest_window_or_evicts_fullest():
    config = PackingConfig(capacity=10, open_windows=2, max_padding=10)
    assert get_window_layout(
        pack_best_fit(make_pieces([5, 7, 2, 6, 5, 23]), config)
    ) == [
        [(1, 7), (2, 2)],
        [(0, 5), (4, 5)],
        [(5, 10)],
        [(5, 10)],
        [(3, 6), (5, 3)],
    ]


@pytest.mark.parametrize(
    "lengths", [[51] * 200, random.Random(1).choices(range(1, 260), k=500)]
)
def test_open_windows_and_padding_stay_within_limits(lengths):
    config = PackingConfig(capacity=100, open_windows=4, max_padding=3)
    windows = list(pack_best_fit(make_pieces(lengths), config))
    open_windows = [window for window in windows if window.is_open]
    assert len(open_windows) <= 4
    closed = [
        *(w for w in windows if not w.is_open),
        *merge_windows(open_windows, config),
    ]
    assert all(0 <= window.free <= 3 for window in closed[:-1])
    ids = [
        (p.doc_id, token) for window in closed for p in window.pieces for token in p.ids
    ]
    assert sorted(ids) == [
        (n, token) for n, size in enumerate(lengths) for token in range(size)
    ]


def test_edge_case_and_duplicate_rows_round_trip(scattered_spark, plain_ids):
    rows = list(enumerate(TEXTS + [generate_text(count, count) for count in range(80)]))
    rows += [rows[20], rows[20], (None, "no id")]
    docs = documents(
        scattered_spark, [{"doc_id": key, "text": text} for key, text in rows]
    )
    docs = with_clashing_columns(docs, "sequence_id", "is_open").repartition(5)
    config = PackingConfig(
        capacity=64, open_windows=3, max_padding=2, merged_partitions=3
    )
    sequences = collect_as_dicts(
        pack_documents(docs, tokens.tokenizer_path(TOKENIZER), config)
    )

    actual = Counter()
    for sequence in sequences:
        ids = np.frombuffer(sequence["token_ids"], "<u4").tolist()
        n_tokens = sequence["n_tokens"]
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 64) and not any(
            ids[n_tokens:]
        )
        for piece in sequence["pieces"]:
            piece_tokens = ids[piece["offset"] :][: piece["length"]]
            actual.update(
                (piece["doc_id"], *token)
                for token in enumerate(piece_tokens, piece["start"])
            )
    assert actual == Counter(
        (key, *t) for key, text in rows for t in enumerate(plain_ids(text))
    )
    assert len({sequence["sequence_id"] for sequence in sequences}) == len(sequences)
    assert sum(sequence["n_tokens"] < 62 for sequence in sequences) <= 2


def test_query_packs_each_token_once_with_low_padding(spark, data_dir, plain_ids):
    tokens_by_doc = {
        row["doc_id"]: plain_ids(row["text"]) for row in stored(data_dir, "documents")
    }
    pieces = collect_as_dicts(packed_pieces(spark, data_dir))
    doc_offsets = defaultdict(int)
    seq_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        doc_tokens = tokens_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_offsets[piece["doc_id"]],
            len(doc_tokens),
        )
        doc_offsets[piece["doc_id"]] += piece["length"]
        piece_tokens = np.array(
            doc_tokens[piece["start"] : doc_offsets[piece["doc_id"]]], "<u4"
        )
        assert piece["ids_crc32"] == zlib.crc32(piece_tokens.tobytes())
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_offsets == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(seq_lengths.values()) == 2048 and sum(
        seq_lengths.values()
    ) > 0.99 * 2048 * len(seq_lengths)


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(documents(spark, []), tokens.tokenizer_path(TOKENIZER)).collect()
        == []
    )
