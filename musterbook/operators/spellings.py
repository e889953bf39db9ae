"""Find each string's best-ranked match within edit distance 1, without pairwise comparisons.

Each string is indexed by *patterns*, formed by replacing a character with a wildcard, inserting a wildcard, or sorting
two adjacent characters. Strings that share a pattern are at most one edit apart, and strings one edit apart share a
pattern, so the best match is the minimum of the per-pattern minimums. A pattern has at most one wildcard, so the
alphabet size bounds its distinct strings, even for common surnames or short names.

Patterns are not shuffled, since a string has three per character. Instead, patterns of equal length that match outside
a short segment around the wildcard form a *block*. Each string is shuffled once per block, and patterns are generated
only for blocks shared with another string, plus one block that keeps the string in the output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.partitions import shuffle_partitions

# Number of wildcard positions per block. Higher values shuffle fewer rows but produce larger blocks.
BLOCKING_SEGMENT_LENGTH = 4


def best_within_one_edit(df: DataFrame, text: Column, rank: Column) -> DataFrame:
    """For each distinct ``text``, return the minimum ``rank`` among rows within edit distance 1 as ``best``.

    An edit inserts, deletes or substitutes one code point, or transposes two adjacent ones. Null strings are dropped.
    """
    texts_df = (
        df.groupBy(text.alias("text"))
        .agg(F.min(rank).alias("own"))
        .dropna(subset="text")
    )
    positions = (
        f"sequence(start, least(start + {BLOCKING_SEGMENT_LENGTH - 1}, length(text)))"
    )
    positions_df = _assign_blocks(texts_df).selectExpr(
        "*", f"explode({positions}) AS at"
    )
    char = "substr(text, at + 1, 1)"
    next_char = "substr(text, at + 2, 1)"
    insertion = "struct(at, text AS rest)"
    substitution = (
        "if(at < length(text), struct(at, overlay(text, '', at + 1, 1) AS rest), NULL)"
    )
    pair_sorted = (
        f"overlay(text, least({char} || {next_char}, {next_char} || {char}), at + 1, 2)"
    )
    transposition = f"if({next_char} NOT IN ('', {char}), struct(-1 - at AS at, {pair_sorted} AS rest), NULL)"
    patterns = (
        f"if(growth = 1, array({insertion}), array({substitution}, {transposition}))"
    )
    patterns_df = positions_df.selectExpr(
        "block", "text", "own", f"inline({patterns})"
    ).dropna(subset="at")
    ranked_df = patterns_df.withColumn(
        "best", F.min("own").over(Window.partitionBy("block", "at", "rest"))
    )
    candidates_df = ranked_df.filter("best < own OR at = 0")
    return candidates_df.groupBy("text").agg(F.min("best").alias("best"))


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Return one row per string and shared ``block``, always keeping one block so unmatched strings are retained.

    The segment begins at ``start`` and includes one extra character to cover a transposition at its end. ``growth`` is
    the pattern length minus the string length.
    """
    growth_df = df.selectExpr("*", "explode(array(0, 1)) AS growth").filter(
        "length(text) + growth > 0"
    )
    segments_df = growth_df.selectExpr(
        "*",
        f"explode(sequence(0, length(text) + growth - 1, {BLOCKING_SEGMENT_LENGTH})) AS start",
    )
    prefix_and_suffix = f"left(text, start), substr(text, start + {BLOCKING_SEGMENT_LENGTH + 2} - growth)"
    blocks_df = segments_df.selectExpr(
        "*", f"xxhash64(length(text) + growth, start, {prefix_and_suffix}) AS block"
    )
    partitioned_df = blocks_df.repartition(shuffle_partitions(df), "block")
    counted_df = partitioned_df.withColumn(
        "company", F.count("*").over(Window.partitionBy("block")) - 1
    )
    return counted_df.filter("company > 0 OR start = 0 AND growth = 1")
