"""Encode a text column as token ids, using a vocabulary file from the `tokenizers` library."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from lapworks.llm.batches import MEGABYTE, slice_by_bytes
from lapworks.session import ship_module_by_value

ship_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")
# Approximate limit on the number of distinct words whose token ids are cached.
MAX_KNOWN_WORDS = 1_000_000

_PROBE_TEXT = " It's  a\tPROBE,\r\n 42 \v\fwords... e.g.,x"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts without adding special tokens. Null texts are treated as empty.

    If the tokenizer ignores whitespace and case, a text's ids are its words' ids concatenated.
    Each distinct word is then encoded once and cached, which saves most of the work on prose.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self._special_tokens = [token.content for token in added_tokens.values()]
        [words] = _split_words(pa.array([_PROBE_TEXT])).tolist()
        self._by_word = np.array_equal(
            self._ids(_PROBE_TEXT), np.concatenate([*map(self._ids, words)])
        )
        if self._by_word:
            # Words never contain a newline, so it can delimit the words encoded in one call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._forget_words()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        for row_slice in slice_by_bytes(texts, 5 * MEGABYTE):
            chunk = texts[row_slice].fill_null("").cast(pa.string())
            yield from (
                self._from_words(chunk)
                if self._by_word
                else map(self._ids, chunk.tolist())
            )
        # The worker is reused across tasks, and Arrow's pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _from_words(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self._known) > MAX_KNOWN_WORDS:
            self._forget_words()
        words = _split_words(texts, self._special_tokens)
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._numbers_of(dict_encoded.dictionary)
        ids = self._known_ids.take(cache_indices).take(dict_encoded.indices)
        text_ends = ids.offsets.to_numpy()[words.offsets.to_numpy()[1:-1]]
        return np.split(ids.values.to_numpy(), text_ends)

    def _numbers_of(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any new words."""
        # Build the hash table from the input words and probe it with the cache to keep it small.
        positions = pc.index_in(self._known, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_ids = map(self._ids_by_word, _chunks(new_words, 500))
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known = pa.concat_arrays([self._known, new_words])
        return cache_indices

    def _ids_by_word(self, words: list[str]) -> pa.ListArray:
        ids = self._ids("\n".join(["", *words, ""]))
        is_delimiter = ids == ids[0]
        offsets = np.flatnonzero(is_delimiter) - np.arange(len(words) + 1)
        return pa.ListArray.from_arrays(offsets, ids[~is_delimiter])

    def _forget_words(self) -> None:
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a vocabulary file (a few MB) and return a function tasks call to get its encoder.

    Python workers reuse broadcast values across tasks, so the encoder's word cache persists too.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


def _split_words(texts: pa.Array, special_tokens: Iterable[str] = ()) -> pa.ListArray:
    """Lowercase ASCII letters, then split on whitespace and between a letter and '.' or ','.

    Case matters in special tokens and before combining marks, so a text that may contain either
    is only split on whitespace.
    """
    normalized = pc.replace_substring_regex(
        pc.ascii_lower(texts), "([a-z])([.,])", r"\1 \2"
    )
    case_sensitive_pattern = "|".join([r"\pM", *map(re.escape, special_tokens)])
    is_case_sensitive = pc.match_substring_regex(
        texts, case_sensitive_pattern, ignore_case=True
    )
    return pc.ascii_split_whitespace(pc.if_else(is_case_sensitive, texts, normalized))


def _chunks(values: pa.Array, length: int) -> Iterator[list]:
    return (
        values[start : start + length].tolist()
        for start in range(0, len(values), length)
    )
