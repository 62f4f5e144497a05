"""Tokenization from a ``tokenizers`` definition file, cached to encode each distinct word once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from wardline.llm import arrays, corpus
from wardline.sources.files import PathLike, read_file

CHUNK_BYTES = 8 * 1024 * 1024

_WORDS_PER_CALL = 500
_WHITE_SPACE_PROBE = " A word,\tand  it's\n\n12 more\r\nwords\x0b.\x0cÉté  "
_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_TRAILING_PUNCTUATION = ".,;:!?"
_SIMPLE_WORD_PROBE = "The USA, Inc. Été; yes: No!! really?! wait... iPhone.,"


def read_vocabulary_bytes(spark: SparkSession, path: PathLike) -> bytes:
    """Read a URI or a local file. Relative paths are resolved against ``TOKENIZER_DIR``."""
    is_uri = urlparse(os.fspath(path)).scheme
    return read_file(
        spark, path if is_uri else Path(os.environ.get("TOKENIZER_DIR", "."), path)
    )


class WordCache:
    """A per-worker cache of token ids, keyed by the full word rather than its hash.

    When the cache is full, the newest entries are evicted, since frequent words tend to be among
    the first seen.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 64 * 1024 * 1024
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return a list of token ids for each row of a ragged array of words."""
        encoded = words.dictionary_encode()
        batch_indices = (
            pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_miss = cache_indices < 0
        if is_miss.any():
            new_words = encoded.dictionary.filter(is_miss)
            cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])

        ids_per_word = self._ids.take(cache_indices).take(encoded.indices)
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return arrays.to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[offsets]
        )


class TextTokenizer:
    """Produces the same token ids as the ``tokenizers`` library, without adding special tokens.

    If the tokenizer discards whitespace, words are encoded individually and cached. If it is also
    case-insensitive and splits on punctuation, lowercased words and their trailing punctuation
    are cached separately as well, so variants of a word share entries.
    """

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> TextTokenizer:
        return cls(read_vocabulary_bytes(spark, path).decode("utf-8"))

    def __reduce__(self):
        return TextTokenizer, (self._definition,)

    def ids(self, text_column: str = "text", end_id: int | None = None) -> Column:
        """Return a column of each text's untruncated token ids, appending ``end_id`` if given."""
        broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(self)

        def token_ids(texts: pa.Array) -> pa.Array:
            id_lists = broadcast_tokenizer.value.encode(texts)
            if end_id is None:
                return id_lists
            ids, offsets = arrays.flatten_list_array(id_lists)
            terminated_ids = np.insert(ids.to_numpy(), offsets[1:], end_id)
            return arrays.to_list_array(
                terminated_ids, offsets + np.arange(len(offsets))
            )

        encode_udf = corpus.make_text_udf(token_ids, "array<int>", CHUNK_BYTES)
        return encode_udf(corpus.clean_text_column(text_column))

    def count(self, text_column: str = "text") -> Column:
        """Return a column of each text's token count, without truncation."""
        broadcast_tokenizer = SparkSession.active().sparkContext.broadcast(self)

        def token_count(texts: pa.Array) -> pa.Array:
            return (
                broadcast_tokenizer.value.encode(texts).value_lengths().cast(pa.int64())
            )

        return corpus.make_text_udf(token_count, "long", CHUNK_BYTES)(
            corpus.clean_text_column(text_column)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._cache:
            return self._cache.encode(*arrays.split_words(texts))
        return pa.array(
            map(self._ids_of, texts.to_pylist()), pa.list_(pa.int32()), size=len(texts)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> WordCache | None:
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(text.split() != [text] for text in added_tokens):
            return None
        if not self._spells(_WHITE_SPACE_PROBE, _WHITE_SPACE_PROBE):
            return None
        cache = WordCache(self._encode_words)
        if any(
            re.fullmatch(f"[{_LATIN_LETTERS}{_TRAILING_PUNCTUATION}]+", text)
            for text in added_tokens
        ):
            return cache
        normalized = _normalize_words(pa.array(_SIMPLE_WORD_PROBE.split())).to_pylist()
        if not self._spells(_SIMPLE_WORD_PROBE, " ".join(normalized)):
            return cache
        return WordCache(
            lambda words: cache.encode(*arrays.split_words(_normalize_words(words)))
        )

    def _spells(self, text: str, words: str) -> bool:
        """Check whether encoding ``words`` one by one gives the same ids as encoding ``text``."""
        return self._ids_of(text) == list(
            chain.from_iterable(map(self._ids_of, words.split()))
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, lengths = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return arrays.to_list_array(
            np.concatenate(ids), arrays.lengths_to_offsets(np.concatenate(lengths))
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase plain Latin words and insert a space before their trailing punctuation."""
    is_latin = pc.match_substring_regex(
        words, f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    data, offsets = arrays.to_byte_buffer(
        pc.if_else(is_latin, pc.ascii_lower(words), words)
    )
    stripped = pc.if_else(is_latin, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words)
    normalized = np.insert(
        data, offsets[:-1] + pc.binary_length(stripped).to_numpy(), ord(" ")
    )
    return arrays.to_binary_array(normalized, offsets + np.arange(len(offsets))).view(
        pa.string()
    )
