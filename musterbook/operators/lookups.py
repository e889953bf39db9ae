"""Lookups against tables of any size, optimized for inputs with a low match rate."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.columns import quote_columns, union_by_name
from musterbook.operators.joins import join_on, salted_join, row_as_value
from musterbook.operators.partitions import get_conf_bytes
from musterbook.workspace import release, stage, stage_with_metrics

# These give the Bloom filter a false positive rate of about 1 in 200.
KEYS_PER_WORD, BITS_PER_KEY = 4, 4

# Caps the broadcast size. Above eight million keys the false positive rate rises, which only affects performance.
MOST_WORDS = 2**21

_ROW_OVERHEAD_BYTES = 32


class KeyFilter:
    """A staged Bloom filter over a single-column DataFrame with about ``num_keys`` distinct keys.

    All bits for a key are in one word, so a membership test takes a single probe of a broadcast table.
    """

    def __init__(self, keys: DataFrame, num_keys: int):
        self._words = min(math.ceil(num_keys / KEYS_PER_WORD) + 1, MOST_WORDS)
        by_word = keys.toDF("key").groupBy(self._word_of("key").alias("_word"))
        self.table = stage(
            by_word.agg(F.bit_or(_key_bitmask("key")).alias("_bits")), "key-filter"
        )

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Build a filter from a single-column DataFrame, using an extra scan to estimate its cardinality."""
        (num_keys,) = keys.toDF("key").agg(F.approx_count_distinct("key")).first()
        return cls(keys, num_keys)

    def sift(self, rows: DataFrame, key: str) -> DataFrame:
        """Return only the candidates of ``split``, using a semi join that Spark pushes below unions and aggregates."""
        all_bits_set = _key_bitmask(key).bitwiseAND(F.bitwise_not("_bits")) == 0
        may_match = (self._word_of(key) == F.col("_word")) & all_bits_set
        return rows.filter(F.col(key).isNotNull()).join(
            F.broadcast(self.table), may_match, "left_semi"
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into candidates and non-matches without a shuffle. ``key`` must have the filter's key type."""
        joined_df = rows.join(
            F.broadcast(self.table), self._word_of(key) == F.col("_word"), "left"
        )
        may_match = F.col(key).isNotNull() & _key_bitmask(key).bitwiseAND(
            F.col("_bits")
        ).eqNullSafe(_key_bitmask(key))
        return joined_df.filter(may_match).drop("_word", "_bits"), joined_df.filter(
            ~may_match
        ).drop("_word", "_bits")

    def _word_of(self, key: str) -> Column:
        return F.pmod(F.hash(key), F.lit(self._words))


class Lookup:
    """A two-column key-value table with unique keys, staged and sized once for reuse.

    The table is broadcast if it fits the session's broadcast threshold. Otherwise only a ``KeyFilter`` is broadcast:
    rows it rejects skip the shuffle, and the remaining candidates go through a salted join.
    """

    def __init__(self, df: DataFrame):
        entries_df = df.toDF("key", "value").dropna(subset="key")
        size_bytes = F.zeroifnull(
            F.sum(F.octet_length(F.concat_ws("", "key", "value")) + _ROW_OVERHEAD_BYTES)
        )
        self._entries, metrics = stage_with_metrics(
            entries_df, "lookup", keys=F.count("*"), size=size_bytes
        )
        can_broadcast = metrics["size"] <= get_conf_bytes(
            df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        self._filter = (
            None
            if can_broadcast
            else KeyFilter(self._entries.select("key"), metrics["keys"])
        )

    def add_to(self, rows: DataFrame, key: str, value_col: str) -> DataFrame:
        """Add the looked-up value as ``value_col``, which is null where column ``key`` is null or unmatched."""
        lookup_df = self._entries.toDF(key, value_col)
        if not self._filter:
            return join_on(rows, F.broadcast(lookup_df), [key], "left")
        candidates_df, unmatched_df = self._filter.split(rows, key)
        return union_by_name(
            unmatched_df,
            salted_join(candidates_df, lookup_df, [key], row_as_value(rows)),
        )

    def release(self) -> None:
        """Delete the staged data. Call this only once nothing will read it again."""
        release(self._entries)
        if self._filter:
            release(self._filter.table)


def _key_bitmask(key: str) -> Column:
    bit_offsets = (
        f"int(shiftright(xxhash64({quote_columns(key)}), {6 * bit}) & 63)"
        for bit in range(BITS_PER_KEY)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {offset})" for offset in bit_offsets))
