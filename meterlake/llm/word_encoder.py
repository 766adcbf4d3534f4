"""Tokenize text with the tokenizers library, encoding each distinct word only once.

A byte-level BPE tokenizer pre-tokenizes text with a fixed regex and never merges across a split.
Splitting a text at any subset of those boundaries and encoding the parts therefore gives the same
token IDs as encoding the whole text.
"""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterlake.llm import arrays

_MAX_CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120
_WORD_BATCH_SIZE = 4096


def _build_safe_split_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build two byte-pair lookup tables: the regex always splits within the pair, or before it."""

    def byte_mask(characters: str) -> np.ndarray:
        return np.isin(np.arange(256), list(characters.encode()))

    alphanumeric = byte_mask(string.ascii_letters + string.digits)
    visible = alphanumeric | byte_mask(string.punctuation)
    # No whitespace character has a UTF-8 lead byte in this range.
    visible_lead_bytes = visible | ((np.arange(256) >= 0xC3) & (np.arange(256) <= 0xE0))
    split_between = np.outer(alphanumeric, byte_mask(string.punctuation))
    split_between |= np.outer(visible, byte_mask(" \t\r\n"))
    return split_between.ravel(), np.outer(byte_mask(" "), visible_lead_bytes).ravel()


class WordEncoder:
    """A tokenizer with a bounded word cache. Applies no special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._splits_by_pattern = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
            and not config["model"].get("dropout")
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        vocabulary = tokenizer.get_vocab()
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._between, self._before = _build_safe_split_tables()
        self._known: dict[str, bytes] = {}
        self._room = _MAX_CACHE_BYTES

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        if not self._splits_by_pattern:
            return self._unpack([self._ask_whole(text) for text in texts.to_pylist()])
        data, bounds = arrays.flatten(texts)
        byte_pairs = data[:-1].astype(np.int64) << 8 | data[1:]
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._between.take(byte_pairs)
        is_boundary[: len(byte_pairs)] |= self._before.take(byte_pairs)
        for row in np.flatnonzero(self._holds_added_token(texts)):
            is_boundary[bounds[row] : bounds[row + 1]] = False
        is_boundary[bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        words, codes = arrays.distinct(arrays.to_binary_array(data, split_offsets))
        ids, word_bounds = self._unpack(
            self._recall(words.view(pa.large_string())), codes
        )
        return ids, word_bounds[np.searchsorted(split_offsets, bounds)]

    def _unpack(
        self, packed_ids: list[bytes], indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        column = pa.array(packed_ids, pa.large_binary())
        data, bounds = arrays.flatten(
            column if indices is None else column.take(indices)
        )
        return data.view(self.id_type), bounds // self.id_type.itemsize

    def _holds_added_token(self, texts: pa.Array) -> np.ndarray:
        has_added_token = np.zeros(len(texts), bool)
        for token in self._added:
            has_added_token |= pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        return has_added_token

    def _recall(self, words: pa.Array) -> list[bytes]:
        """Return the packed token IDs of each word, encoding cache misses in batches.

        Frequent words tend to appear early, so they are cached before the cache fills up.
        """
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, word_list))
        for index in np.flatnonzero(self._holds_added_token(words)):
            packed_ids[index] = self._ask_whole(word_list[index])
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start in range(0, len(cache_misses), _WORD_BATCH_SIZE):
            indices = cache_misses[start : start + _WORD_BATCH_SIZE]
            new_words = [word_list[index] for index in indices]
            new_ids = self._ask_words(new_words)
            for index, ids in zip(indices, new_ids):
                packed_ids[index] = ids
            if self._room > 0:
                self._known.update(zip(new_words, new_ids))
                self._room -= sum(
                    map(len, new_words + new_ids)
                ) + _CACHE_ENTRY_BYTES * len(indices)
        return packed_ids

    def _ask_whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.id_type).tobytes()

    def _ask_words(self, words: list[str]) -> list[bytes]:
        """Encode a batch of words in a single tokenizer call.

        Byte-level tokens have one character per byte, so their lengths give the word boundaries.
        """
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, self.id_type)
        word_bounds = arrays.lengths_to_bounds([len(word.encode()) for word in words])
        offsets = np.searchsorted(
            arrays.lengths_to_bounds(self._token_bytes[ids]), word_bounds
        )
        return (
            arrays.to_binary_array(ids, offsets * ids.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
