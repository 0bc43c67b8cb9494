"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clicktide.llm.arrays import to_list_array, counts_to_offsets
from clicktide.llm.words import Words

MAX_CACHED_WORDS = 1_500_000
# Every batch of texts scans the whole word cache, so batches should be about this large to amortize the cost.
BATCH_BYTES = 4 << 20

_MAX_CACHED_BATCHES = 1000
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.uint32())})
# Uncached words are encoded in bulk, with this separator marking where each word's ids end.
_WORD_SEPARATOR = "\x00"
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE_TEXT = " It's  a\ttrial,\r\nwith 12 \u0301kinds\vof\fspace. \n"


class Encoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    ``by_word`` is for tokenizers that discard whitespace and encode each word independently. Each distinct word is
    then encoded once and stored in ``word_cache``, which produces the same ids several times faster. Raises
    ``ValueError`` if word-level and full-text encoding disagree on a probe text.
    """

    def __init__(
        self,
        description: str,
        end_id: int,
        by_word: bool = False,
        word_cache: list | None = None,
    ):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id, self._by_word = end_id, by_word
        self._remembered: list[pa.RecordBatch] = (
            [] if word_cache is None else word_cache
        )
        if by_word and not np.array_equal(
            self._words(pa.array([_WHITESPACE_PROBE_TEXT]))[0],
            self._whole([_WHITESPACE_PROBE_TEXT])[0],
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

    @property
    def id_bits(self) -> int:
        """The number of bits needed to store the largest token id."""
        return max(1, self._end_id, *self._tokenizer.get_vocab().values()).bit_length()

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode full texts and return the concatenated ids and each text's offset into them."""
        ids = [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), counts_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _learn(self, words: pa.Array) -> pa.RecordBatch:
        """Encode distinct words and cache their ids."""
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        separator = f" {_WORD_SEPARATOR} ".encode()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list), _WORDS_PER_CALL)
        )
        encoded_batches = [
            self._whole([separator.join([*batch, b""]).decode()])[0]
            for batch in batches
        ]
        ids, (separator_ids, _) = np.concatenate(
            [np.empty(0, "<u4"), *encoded_batches]
        ), self._whole([_WORD_SEPARATOR])
        ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) == 1 and len(ends) == len(word_list):
            ids = np.delete(ids, ends)
            counts = np.diff(ends, prepend=-1) - 1
        else:
            ids, offsets = self._whole([word.decode() for word in word_list])
            counts = np.diff(offsets)
        # Evict from the middle: the oldest batches hold frequent words and the newest hold words for the current topic.
        while (
            sum(map(len, self._remembered)) > MAX_CACHED_WORDS
            or len(self._remembered) > _MAX_CACHED_BATCHES
        ):
            self._remembered.pop(len(self._remembered) // 2)
        self._remembered.append(
            pa.record_batch([words, to_list_array(ids, counts)], ["word", "ids"])
        )
        return self._remembered[-1]

    def _words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts word by word using the cache, returning the same result as :meth:`_whole`."""
        words = Words(texts)
        word_indices, distinct_words = words.numbered()
        cache = pa.Table.from_batches(self._remembered, _WORD_CACHE_SCHEMA)
        positions = pc.index_in(cache["word"], distinct_words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        ids = [
            *cache["ids"].filter(positions.is_valid()).chunks,
            self._learn(distinct_words.take(misses))["ids"],
        ]
        ordered_ids = pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([hits, misses]))[word_indices]
        )
        return (
            ordered_ids.flatten().to_numpy(),
            ordered_ids.offsets.to_numpy()[words.bounds],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids and the token count per text. Nulls are treated as empty."""
        ids, offsets = (
            self._words(texts)
            if self._by_word
            else self._whole(texts.fill_null("").to_pylist())
        )
        return np.insert(ids, offsets[1:], self._end_id), np.diff(offsets) + 1
