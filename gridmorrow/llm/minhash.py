"""Word n-gram shingling, MinHash signatures and LSH banding tuned to a target recall."""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gridmorrow.llm.words import mix64, ngram_hashes, split_words


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets are a candidate pair if all ``rows`` hashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding that achieves ``recall`` at the similarity threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with the given Jaccard similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)

    def band_hashes(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return LSH hashes with one row per set and one column per band.

        Each band has its own seed to avoid collisions across bands.
        """
        shingles = (np.concatenate(shingle_sets) >> np.uint64(32)).astype(
            np.uint32
        ) | np.uint32(1)
        starts = np.cumsum([0, *map(len, shingle_sets[:-1])])
        multipliers = (
            mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        permuted = np.empty_like(shingles)
        minhashes = [
            np.minimum.reduceat(np.multiply(shingles, multiplier, permuted), starts)
            for multiplier in multipliers
        ]
        hashes = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))[:, None]
        for row in np.reshape(minhashes, (self.rows, self.bands, len(shingle_sets))):
            hashes = mix64(hashes ^ row)
        return hashes.view(np.int64).T


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text.

    Texts with fewer than ``n`` words, including empty texts, are padded to a single n-gram.
    """
    words, shingle_sets = split_words(texts), []
    hashes = mix64(ngram_hashes(words.hashes, n))
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= n:
            text_hashes = np.sort(hashes[start : stop - n + 1])
            shingle_sets.append(
                text_hashes[np.append(True, text_hashes[1:] != text_hashes[:-1])]
            )
        else:
            shingle_sets.append(
                mix64(
                    ngram_hashes(
                        np.pad(words.hashes[start:stop], (0, n - stop + start)), n
                    )
                )
            )
    return shingle_sets
