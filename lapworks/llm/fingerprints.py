"""Compute document fingerprints using locally consistent parsing.

Each text is parsed bottom-up. Runs of a repeated symbol are collapsed into phrases, and
deterministic coin tossing (Cole and Vishkin, 1986) splits the rest into phrases of a few symbols.
A phrase is identified by a hash of its parts, called its name, and becomes a symbol at the next
level. Each boundary depends on only a few neighbours, so the interiors of identical substrings get
the same hashes regardless of position (Sahinalp and Vishkin, 1994; Mehlhorn, Sundar and Uhrig,
1997).

A fingerprint is the root hash of the text followed by a one-permutation MinHash of its phrases.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapworks.llm.batches import Batches, set_default_batch_size, slice_by_bytes
from lapworks.session import ship_module_by_value

ship_module_by_value(__name__)

SKETCH_BINS = 128
# In code points. Unrelated texts in the same language share many phrases shorter than this.
MIN_PHRASE_LENGTH = 8
# Longer texts are parsed in chunks of this many code points to bound task memory. Chunking does
# not change the resulting phrases.
CHUNK_LENGTH = 1 << 20

# Four rounds reduce 64-bit hashes to six colours, with local maxima at most ten symbols apart.
_COIN_TOSS_ROUNDS = 4
# A block boundary depends on this many preceding symbols and one following symbol.
_CONTEXT_LENGTH = _COIN_TOSS_ROUNDS + 1
_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("bins", ">u2", SKETCH_BINS)])
# Texts are parsed together in slices small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 16

# One level's symbols: hashes, start offsets plus the final end offset, and a mask of new phrases.
_Symbols = tuple[np.ndarray, np.ndarray, np.ndarray]


def fingerprint(text: Column, min_length: int = MIN_PHRASE_LENGTH) -> Column:
    """Return a deterministic binary fingerprint of the text. Null is treated as an empty string."""

    @F.arrow_udf("binary")
    def fingerprints(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, _SLICE_BYTES)
        rows = (
            row
            for row_slice in slices
            for row in _compute_sketches(texts[row_slice], min_length)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return fingerprints(text)


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from their fingerprints.

    Returns 1 for identical texts, including empty ones, and null if either fingerprint is null.
    """

    @F.arrow_udf("double")
    def shared_bins(left: pa.Array, right: pa.Array) -> pa.Array:
        left_bins = _decode_bins(left)
        right_bins = _decode_bins(right)
        num_occupied = ((left_bins | right_bins) != 0).sum(axis=1)
        distance = (left_bins != right_bins).sum(axis=1) / num_occupied.clip(min=1)
        return pa.array(
            1 - distance, mask=np.asarray(left.is_null()) | np.asarray(right.is_null())
        )

    return shared_bins(left, right)


def compute_phrase_signatures(docs: DataFrame, min_length: int = 64) -> DataFrame:
    """Return a row per phrase of at least `min_length` code points, for joining on shared passages.

    The output columns are `doc_id`, `level`, `start`, `length` and `signature`. Null and empty
    texts produce no rows, and duplicate input rows produce duplicate phrases. Input columns other
    than `doc_id` and `text` are ignored.
    """

    def parse_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
                for phrases in _iter_phrases(batch["text"][row_slice], min_length):
                    columns = {
                        "doc_id": batch["doc_id"][row_slice].take(phrases.text),
                        "level": np.full(len(phrases.name), phrases.level, np.int32),
                        "start": phrases.start,
                        "length": phrases.length,
                        "signature": phrases.name.view(np.int64),
                    }
                    yield pa.record_batch(columns).filter(phrases.length >= min_length)

    set_default_batch_size(docs.sparkSession)
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        parse_batches,
        "doc_id bigint, level int, start bigint, length bigint, signature bigint",
    )


class _Phrases(NamedTuple):
    level: int
    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    name: np.ndarray
    is_whole: np.ndarray


class _CarryBuffer:
    """Buffer for a level's trailing symbols, whose phrase may continue in the next chunk."""

    def __init__(self) -> None:
        self.names = np.empty(0, np.uint64)
        self.starts = np.empty(0, np.int64)
        # `context` counts leading context-only symbols; `repeats` is the buffered run's length - 1.
        self.context = self.repeats = 0

    def runs(self, names: np.ndarray, starts: np.ndarray, is_last: bool) -> _Symbols:
        """Consume more symbols and return the completed runs."""
        names, starts, opens_text = self._followed_by(names, starts)
        bounds, run_names = _encode_runs(names, opens_text, self.repeats)
        sizes = np.diff(bounds)
        sizes[0] += self.repeats
        if is_last:
            return run_names, starts[bounds], sizes > 1
        self.names, self.starts = names[bounds[-2:-1]], starts[bounds[-2:-1]]
        self.repeats = int(sizes[-1]) - 1
        return run_names[:-1], starts[bounds[:-1]], sizes[:-1] > 1

    def blocks(self, names: np.ndarray, starts: np.ndarray, is_last: bool) -> _Symbols:
        """Consume more symbols and return the completed blocks."""
        names, starts, opens_text = self._followed_by(names, starts)
        bounds, block_names = _encode_blocks(names, opens_text)
        bounds, block_names = (
            bounds[bounds >= self.context],
            block_names[bounds[:-1] >= self.context],
        )
        if not is_last:
            bounds = bounds[:-1]
            block_names = block_names[:-1]
            self.context = min(bounds[-1], _CONTEXT_LENGTH)
            carry_indices = np.arange(bounds[-1] - self.context, len(names))
            self.names, self.starts = names[carry_indices], starts[carry_indices]
        return block_names, starts[bounds], np.diff(bounds) > 1

    def _followed_by(
        self, names: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        names = np.concatenate([self.names, names])
        starts = np.concatenate([self.starts, starts])
        opens_text = np.zeros(len(starts), bool)
        opens_text[[0, -1]] = True
        return names, starts, opens_text


def _compute_sketches(texts: pa.Array, min_length: int) -> np.ndarray:
    """Return one row of fingerprint bytes per text.

    Empty bins are 0. The others store their minimum hash, reduced to 16 bits.
    """
    sketches = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    sentinel = np.iinfo(np.uint64).max
    min_hashes = np.full(len(texts) * SKETCH_BINS, sentinel, np.uint64)
    for _, text_idx, _, _, names, is_whole in _iter_phrases(texts, min_length):
        np.minimum.at(
            min_hashes,
            text_idx * SKETCH_BINS + (names % SKETCH_BINS).view(np.int64),
            names,
        )
        sketches["root"][text_idx[is_whole]] = _splitmix64(names[is_whole])
    sketches["bins"] = np.where(
        min_hashes == sentinel, 0, min_hashes % 0xFFFF + 1
    ).reshape(-1, SKETCH_BINS)
    return sketches.view(np.uint8).reshape(len(texts), -1)


def _decode_bins(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.fill_null(bytes(_FINGERPRINT_DTYPE.itemsize))
    return np.frombuffer(b"".join(filled.tolist()), _FINGERPRINT_DTYPE)["bins"]


def _iter_phrases(texts: pa.Array, min_length: int) -> Iterator[_Phrases]:
    """Yield each level's new phrases that reach `min_length` or span an entire text."""
    strings = texts.fill_null("").tolist()
    yield from _parse(
        [text if len(text) <= CHUNK_LENGTH else "" for text in strings], min_length
    )
    for text_idx, text in enumerate(strings):
        if len(text) > CHUNK_LENGTH:
            yield from _parse_in_chunks(text, text_idx, min_length)


def _parse_in_chunks(text: str, text_idx: int, min_length: int) -> Iterator[_Phrases]:
    """Parse a long text in chunks, carrying each level's incomplete phrase over to the next chunk."""
    buffers = defaultdict(_CarryBuffer)
    for offset in range(0, len(text), CHUNK_LENGTH):
        names = _hash_code_points(text[offset : offset + CHUNK_LENGTH])
        starts = offset + np.arange(len(names) + 1)
        is_new = True
        is_last = starts[-1] == len(text)
        for level, encode in enumerate(cycle([_CarryBuffer.runs, _CarryBuffer.blocks])):
            lengths = np.diff(starts)
            is_whole = lengths == len(text)
            idx = np.flatnonzero(is_new & ((lengths >= min_length) | is_whole))
            text_indices = np.full(len(idx), text_idx)
            yield _Phrases(
                level,
                text_indices,
                starts[idx],
                lengths[idx],
                names[idx],
                is_whole[idx],
            )
            if not len(names) or is_whole.any():
                break
            names, starts, is_new = encode(buffers[level], names, starts, is_last)


def _parse(strings: list[str], min_length: int) -> Iterator[_Phrases]:
    text_offsets = np.cumsum([0, *map(len, strings)])
    names = _hash_code_points("".join(strings))
    # Both arrays have a trailing sentinel that marks the end of the last text.
    starts = np.arange(len(names) + 1)
    opens_text = np.zeros(len(starts), bool)
    opens_text[text_offsets] = True

    is_new = True
    for level, encode in enumerate(cycle([_encode_runs, _encode_blocks])):
        lengths = np.diff(starts)
        is_whole = opens_text[:-1] & opens_text[1:]
        idx = np.flatnonzero(is_new & ((lengths >= min_length) | is_whole))
        text_indices = np.searchsorted(text_offsets, starts[idx], side="right") - 1
        relative_starts = starts[idx] - text_offsets[text_indices]
        yield _Phrases(
            level,
            text_indices,
            relative_starts,
            lengths[idx],
            names[idx],
            is_whole[idx],
        )
        if is_whole.all():
            return
        bounds, names = encode(names, opens_text)
        starts = starts[bounds]
        opens_text = opens_text[bounds]
        is_new = np.diff(bounds) > 1


def _hash_code_points(text: str) -> np.ndarray:
    return _splitmix64(np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1))


def _encode_runs(
    names: np.ndarray, opens_text: np.ndarray, repeats: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode the symbols, hashing each run by its symbol and length.

    `repeats` is the count carried over from earlier chunks and is added to the first run's length.
    """
    is_run_start = opens_text.copy()
    is_run_start[1:-1] |= names[1:] != names[:-1]
    bounds = np.flatnonzero(is_run_start)
    names = names[bounds[:-1]]
    sizes = np.diff(bounds).view(np.uint64)
    sizes[0] += repeats
    repeated = np.flatnonzero(sizes > 1)
    names[repeated] = _splitmix64(~names[repeated] + sizes[repeated])
    return bounds, names


def _encode_blocks(
    names: np.ndarray, opens_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Start a block at each local colour maximum and hash each block. Adjacent symbols must differ."""
    colours = names
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _reduce_colours(colours, opens_text[:-1])
    is_peak = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_block_start = opens_text.copy()
    is_block_start[1:-2] |= is_peak & ~opens_text[:-3] & ~opens_text[2:-1]
    bounds = np.flatnonzero(is_block_start)

    block_names = names[bounds[:-1]]
    sizes = np.diff(bounds)
    active = np.arange(len(sizes))
    for offset in range(1, sizes.max()):
        active = active[sizes[active] > offset]
        block_names[active] = _combine_hashes(
            block_names[active], names[bounds[active] + offset]
        )
    return bounds, block_names


def _reduce_colours(colours: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Recolour using the index and value of the lowest bit that differs from the left neighbour."""
    diff_bits = colours ^ np.roll(colours, 1)
    diff_bits[is_first] = 1
    lowest_bit = diff_bits & -diff_bits
    return 2 * np.bitwise_count(lowest_bit - 1) + ((colours & lowest_bit) != 0)


def _combine_hashes(names: np.ndarray, next_names: np.ndarray) -> np.ndarray:
    return _splitmix64(3 * names + next_names)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit mixing function."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
