"""Words and word n-grams as 64-bit hashes, computed for many texts at once inside a task."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Texts are worked on in runs of about this size, which bounds memory and stays in the CPU's cache.
CHUNK_BYTES = 1 << 19

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 32
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of consecutive texts. Those of text ``i`` are ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray  # the UTF-8 bytes of all texts, each followed by a space
    text_starts: (
        np.ndarray
    )  # where in ``data`` each text begins, and then where the last one ends
    starts: np.ndarray  # where in ``data`` each word begins
    lengths: np.ndarray  # in bytes
    hashes: np.ndarray  # blind to the case of A-Z
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def runs(texts: pa.Array, run_bytes: int | None = None) -> Iterator[slice]:
    """Cut the rows into runs of about ``run_bytes``, by default ``RUN_BYTES``. No text is ever cut."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    cuts = np.flatnonzero(np.diff(ends // (run_bytes or CHUNK_BYTES))) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *cuts.tolist(), len(texts)])
        if stop > start
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, in runs by the size of their column ``text``."""
    return (batch[run] for batch in batches for run in runs(batch["text"]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Words as runs of anything but space, tab and ASCII line breaks. A null text has none."""
    return _tokenize(_to_utf8_bytes(texts))


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Words as runs of letters and digits, in lower case: blind to punctuation and layout.

    In a script that is written without spaces, every character is a word.
    """
    plain = pc.replace_substring_regex(
        pc.utf8_lower(texts),
        rf"[^\x00-\x7f\pL\pN\pM]|({_UNSPACED_SCRIPT_PATTERN})",
        r" \1 ",
    )
    return _tokenize(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in _to_utf8_bytes(plain)]
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of ``n`` consecutive words, by the position of its first word."""
    count = max(len(hashes) - n + 1, 0)
    grams = hashes[:count]
    for shift in range(1, n):
        grams = grams * _HASH_MULTIPLIER + hashes[shift : shift + count]
    return grams


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... anew for each of consecutive groups with these sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Consecutive groups of values with these sizes, as one Arrow list each."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    joined = b" ".join([*texts, b""])
    data = np.frombuffer(joined, np.uint8)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = edges[::2].copy()
    lengths = edges[1::2] - edges[::2]
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    hashes = _hash_spans(joined.lower() + bytes(8), starts, lengths)
    return TokenizedTexts(
        data, text_starts, starts, lengths, hashes, np.searchsorted(starts, text_starts)
    )


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all spans eight bytes at a time; only unusually long ones are taken one by one."""
    eight_bytes_at = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    first = eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[longer] - done
        chunk = (
            eight_bytes_at[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        )
        hashes[longer] = mix64(hashes[longer] ^ chunk)
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            padded[starts[word] : starts[word] + lengths[word]]
        )
    return hashes
