"""A Bloom filter, built with Spark and probed in NumPy, so tasks can filter 64-bit hashes before creating rows."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the size of the filter sent to every task. There is at least one word per hash up to four million hashes;
# adding more only raises the false positive rate.
MAX_WORD_BITS = 22

_BIT_OFFSETS = (40, 46, 52, 58)


class HashFilter:
    """A Bloom filter over a single-column DataFrame of about ``estimated_count`` uniformly distributed hashes."""

    def __init__(self, hashes_df: DataFrame, estimated_count: int):
        self._words = np.zeros(
            2 ** min(estimated_count.bit_length() + 2, MAX_WORD_BITS), np.uint64
        )
        mask_expr = " | ".join(
            f"shiftleft(1L, int(shiftright(value, {offset}) & 63))"
            for offset in _BIT_OFFSETS
        )
        by_word = hashes_df.toDF("value").groupBy(
            F.pmod("value", F.lit(len(self._words))).alias("word")
        )
        word_masks = by_word.agg(F.expr(f"bit_or({mask_expr}) AS bits")).toArrow()
        self._words[word_masks["word"].to_numpy()] = (
            word_masks["bits"].to_numpy().view(np.uint64)
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that pass the filter. False positives are possible."""
        words = self._words.take(hashes.view(np.int64) & len(self._words) - 1)
        indices = np.flatnonzero(words)
        for offset in _BIT_OFFSETS:
            indices = indices[
                words[indices] >> (hashes[indices] >> offset & 63) & 1 == 1
            ]
        return indices
