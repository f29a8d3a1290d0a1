"""Batch tokenization of full texts within a Spark task."""

import os
from functools import cached_property
from itertools import compress, pairwise
from operator import not_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gridmorrow.llm.words import to_list_array

TOKEN_DTYPE = np.dtype("<u4")

# Memory budget for each Python worker's word cache, and the overhead per cache entry.
MEMORY_BYTES = 256 << 20
_CACHE_ENTRY_BYTES = 130
_WORDS_PER_CALL = 256


class TextEncoder:
    """Encoder that passes each text to the tokenizer unchanged. It is sent to the workers before first use."""

    def __init__(self, tokenizer: Tokenizer):
        self._definition = tokenizer.to_str()
        self._specials_are_text = tokenizer.encode_special_tokens

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. No special tokens are added."""
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.concatenate(
            [np.array(ids, TOKEN_DTYPE) for ids in encoded]
        ), np.array(list(map(len, encoded)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._specials_are_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class CachedWordEncoder(TextEncoder):
    """Encoder that caches token ids per word. The tokenizer must drop whitespace and never merge across it.

    Most words repeat, and a cache lookup is far cheaper than tokenization.
    """

    def __init__(self, tokenizer: Tokenizer):
        if tokenizer.encode(" \t\n", add_special_tokens=False).ids:
            raise ValueError(
                "this tokenizer keeps white space, so it cannot be used word by word"
            )
        super().__init__(tokenizer)
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. No special tokens are added."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        packed_ids = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = (
            np.fromiter(map(len, packed_ids), np.int64) // TOKEN_DTYPE.itemsize
        )
        ids = to_list_array(
            np.frombuffer(b"".join(packed_ids), TOKEN_DTYPE), token_counts
        ).take(words.indices)
        word_offsets = word_lists.offsets.to_numpy()
        return ids.values.to_numpy(), np.diff(
            ids.offsets.to_numpy()[word_offsets]
        ).astype(np.int64)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        packed_ids = list(map(self._known.get, words))
        cache_misses = list(compress(range(len(words)), map(not_, packed_ids)))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            for idx, ids in zip(
                indices, self._tokenize([words[idx] for idx in indices])
            ):
                packed_ids[idx] = self._known[words[idx]] = ids
        return packed_ids

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Return each word's packed token ids. For speed, encode all words in one call and split by offset."""
        line = b" ".join(words).decode()
        encoding = self._tokenizer.encode(line, add_special_tokens=False)
        word_ends = np.cumsum([len(word) + 1 for word in line.split(" ")])
        byte_ends = (
            np.searchsorted([start for start, _ in encoding.offsets], word_ends)
            * TOKEN_DTYPE.itemsize
        )
        packed_ids = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
        self._known_bytes += (
            len(line) + len(packed_ids) + _CACHE_ENTRY_BYTES * len(words)
        )
        return [
            packed_ids[start:stop] for start, stop in pairwise([0, *byte_ends.tolist()])
        ]
