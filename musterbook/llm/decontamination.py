"""Detect benchmark items in training documents, including edited or reworded copies.

1. Count the corpus frequency of each benchmark word. An item's *seeds* are the n-grams that are unlikely to occur by
   chance given these frequencies. Counting words rather than n-grams ensures that an item keeps its seeds even if it
   has leaked a million times.
2. Join documents to items on their seeds, and extract the passage around each match.
3. Score each passage against its item with word-level Smith-Waterman alignment.

The corpus is scanned twice regardless of benchmark size. Only Bloom filters of the benchmark's words and seeds are
sent to every task, and only documents that pass the seed filter are shuffled, as word hashes.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from musterbook.llm.common.arrays import (
    TokenizedTexts,
    rebatch_by_size,
    lengths_to_offsets,
    tokenize_words,
    release_memory,
    window_hashes,
)
from musterbook.llm.common.frames import (
    frugal,
    select_id_and_text,
    stage_step,
    unwrap_row,
    wrap_row,
)
from musterbook.llm.common.hash_filter import HashFilter
from musterbook.operators.joins import salted_join
from musterbook.workspace import release, stage_with_metrics

logger = logging.getLogger(__name__)

# Alignment scores for a matching word, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# Scripts written without spaces. Each of their characters is aligned as a separate token.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)

# Number of unspaced-script characters that count as one word in the leak length thresholds.
CHARACTERS_PER_WORD = 3

# Smoothing term added to the corpus word count for short items, since frequencies from a tiny corpus are unreliable.
_UNSEEN_WORDS = 10_000

_CHUNK_BYTES = 2_000_000
_SEEDS_SCHEMA = "seeds array<struct<seed: bigint, at: bigint>>"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Thresholds for leak detection. Word matching ignores case and punctuation.

    Attributes:
        min_similarity: A passage is a leak if it reaches this fraction of the item's maximum score.
        min_run: A score worth this many consecutive matching words also qualifies, to catch parts of long items.
        min_words: Lower bound on the required score, in matching words. Shorter items must match in full.
        item_chance: Items shorter than ``min_words`` are skipped if their probability of a chance match exceeds this.
        seed_words: Seed length in words. A leak must preserve at least this many consecutive words to be detected.
        seed_chance: Maximum per-position probability of a seed. The rarer half of an item's n-grams always qualifies.
    """

    min_similarity: float = 0.5
    min_run: int = 13
    min_words: int = 8
    item_chance: float = 1e-15
    seed_words: int = 3
    seed_chance: float = 1e-8

    def least_score(self, length: Column, tokens_per_word: Column) -> Column:
        """Return the minimum alignment score that counts as a leak for an item of ``length`` tokens."""
        min_tokens = F.greatest(
            F.least(self.min_similarity * length, self.min_run * tokens_per_word),
            self.min_words * tokens_per_word,
        )
        return MATCH * F.least(min_tokens, length)


def align_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Align each benchmark item (``item_id``, ``text``) with every document passage that shares a seed with it.

    Returns ``doc_id``, ``text_hash``, ``item_id``, ``score``, ``similarity`` (fraction of the maximum score), the
    alignment's ``start`` and ``end`` word offsets (zero-based, end exclusive) and a ``leaked`` flag.
    """
    texts = select_id_and_text(docs)
    with frugal(docs.sparkSession):
        items, metrics = stage_with_metrics(
            _build_item_seeds(texts, benchmark, search),
            "seeded-items",
            seeds=F.zeroifnull(F.sum(F.size("seeds"))),
            widths=F.collect_set(
                F.when(
                    F.size("seeds") > 0,
                    F.least(F.size("item"), F.lit(search.seed_words)),
                )
            ),
            common=F.count_if(F.col("status") == "too_common"),
        )
    if metrics["common"]:
        logger.warning(
            "%d short item(s) are too common to prove a leak; describe_items names them",
            metrics["common"],
        )
    seeds = items.select("item_no", F.size("item").alias("length"), F.inline("seeds"))
    find_candidates = partial(
        _find_candidate_docs,
        seeds=HashFilter(seeds.select("seed"), metrics["seeds"]),
        widths=list(metrics["widths"]),
    )
    keyed_docs = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "suspect": F.monotonically_increasing_id()}
    )
    schema = (
        f"{keyed_docs.drop('text').schema.toDDL()}, words array<int>, {_SEEDS_SCHEMA}"
    )
    candidate_docs = stage_step(
        keyed_docs.mapInArrow(find_candidates, schema), "suspects"
    )
    passages = stage_step(
        _extract_candidate_passages(candidate_docs, seeds), "passages"
    )
    pairs = salted_join(
        passages, items.drop("status", "seeds"), ["item_no"], F.col("suspect"), "inner"
    )
    aligned = pairs.mapInArrow(
        _align_batches,
        f"{pairs.schema.toDDL()}, score bigint, start bigint, end bigint",
    )
    score, length = F.col("score"), F.size("item")
    flagged = aligned.select(
        *("doc_id", "text_hash", "item_id", "score", "start", "end"),
        (score / (MATCH * length)).alias("similarity"),
        (score >= search.least_score(length, F.col("per_word"))).alias("leaked"),
    )
    alignments = stage_step(flagged, "alignments")
    release(items, candidate_docs, passages)
    return alignments


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add ``contaminated`` and the closest leak's ``item_id``, ``similarity``, ``leak_start`` and ``leak_end``.

    Ties are broken by lowest item id, then earliest passage. Each row is evaluated on its own full text, regardless of
    id, length or duplicates. Null and empty texts are never flagged, and null or empty items match nothing.
    """
    flagged = _with_closest_leak(docs, benchmark, search).withColumn(
        "contaminated", F.col("similarity").isNotNull()
    )
    return unwrap_row(
        flagged, "contaminated", "item_id", "similarity", "leak_start", "leak_end"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` does not flag, unchanged."""
    return unwrap_row(
        _with_closest_leak(docs, benchmark, search).filter(F.col("similarity").isNull())
    )


def describe_items(
    docs: DataFrame,
    benchmark: DataFrame,
    search: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the number of ``seeds`` and the ``status`` of each distinct item with at least one word.

    The status is 'searched' if the item has seeds. Otherwise it is 'absent' (the corpus lacks the words needed for a
    match) or 'too_common' (the item is so short and common that a match would not be evidence of a leak).
    """
    items = _build_item_seeds(select_id_and_text(docs), benchmark, search)
    return items.select("item_id", F.size("seeds").alias("seeds"), "status")


def smith_waterman(
    item: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score, start and end of the best local alignment of ``item`` in each row of ``passages``.

    Each cell is packed as score * width + start, so a single maximum propagates both. The scoring matrix is vectorized
    by row, with gaps along the row computed as a running maximum.
    """
    width = passages.shape[1] + 1
    positions = np.arange(width)
    gap_penalties = GAP * width * positions
    row = np.tile(positions, (len(passages), 1))
    best = row.copy()
    for word in item:
        diagonal = row[:, :-1] + np.where(
            passages == word, MATCH * width, MISMATCH * width
        )
        row = np.maximum(row + GAP * width, positions)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    end = (best // width).argmax(axis=1)
    return *np.divmod(best[np.arange(len(best)), end], width), end


def _with_closest_leak(
    docs: DataFrame, benchmark: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    leaks = align_passages(docs, benchmark, search).filter("leaked")
    leak = F.struct(
        "item_id",
        "similarity",
        F.col("start").alias("leak_start"),
        F.col("end").alias("leak_end"),
    )
    closest_leak = F.min_by(
        leak, F.struct(-F.col("similarity"), "item_id", "start")
    ).alias("leak")
    leaks_by_text = (
        leaks.groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(closest_leak)
        .select("key", "leak.*")
    )
    join_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return wrap_row(docs, key=join_key).join(
        stage_step(leaks_by_text, "leaks"), "key", "left"
    )


def _tokenize_and_hash(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts, np.ndarray]]:
    """Rebatch by size and yield each batch without ``text``, along with its tokens and vocabulary hashes."""
    for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        words = tokenize_words(batch["text"])
        if pc.any(
            pc.match_substring_regex(words.vocabulary, UNSPACED_SCRIPT_PATTERN)
        ).as_py():
            words = tokenize_words(
                pc.replace_substring_regex(
                    batch["text"], rf"{UNSPACED_SCRIPT_PATTERN}\pM*", r" \0 "
                )
            )
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        yield batch.drop_columns("text"), words, np.fromiter(
            map(xxh3_64_intdigest, vocab_bytes), np.uint64
        )
    release_memory()


def _to_list_array(
    values: np.ndarray | pa.Array, row_idx: np.ndarray, num_rows: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_idx, minlength=num_rows)), values
    )


def _build_seed_lists(
    seeds: np.ndarray, starts: np.ndarray, row_idx: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group seeds into one list per row. ``starts`` must be ascending offsets into the flattened words of all rows."""
    positions = starts - np.searchsorted(row_idx, row_idx[starts])
    return _to_list_array(
        pa.StructArray.from_arrays([seeds.view(np.int64), positions], ["seed", "at"]),
        row_idx[starts],
        num_rows,
    )


def _build_item_seeds(
    docs: DataFrame, benchmark: DataFrame, search: DecontaminationConfig
) -> DataFrame:
    def tokenize_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words, hashes in _tokenize_and_hash(batches):
            is_unspaced = np.asarray(
                pc.match_substring_regex(words.vocabulary, UNSPACED_SCRIPT_PATTERN)
            )[words.code]
            weights = np.bincount(
                words.text, np.where(is_unspaced, 1, CHARACTERS_PER_WORD), len(batch)
            )
            tokens_per_word = (
                CHARACTERS_PER_WORD
                * np.bincount(words.text, minlength=len(batch))
                / np.maximum(weights, 1)
            )
            word_lists = _to_list_array(
                hashes.view(np.int64)[words.code], words.text, len(batch)
            )
            yield batch.append_column("per_word", tokens_per_word).append_column(
                "words", word_lists
            )

    texts = benchmark.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).distinct()
    items = texts.mapInArrow(
        tokenize_items, "item_id bigint, per_word double, words array<bigint>"
    )
    numbered_items = items.withColumn("item_no", F.monotonically_increasing_id())
    items, metrics = stage_with_metrics(
        numbered_items, "items", words=F.zeroifnull(F.sum(F.size("words")))
    )
    item_words = items.select("item_no", F.posexplode("words").alias("at", "word"))
    counts, total = _word_counts(
        docs, HashFilter(item_words.select("word"), metrics["words"])
    )
    grouped = (
        salted_join(item_words, counts, ["word"], F.col("item_no"))
        .fillna({"uses": 0})
        .groupBy("item_no")
    )
    counts_by_item = grouped.agg(
        F.sort_array(F.collect_list(F.struct("at", "uses")))
        .getField("uses")
        .alias("uses")
    )
    schema = f"item_no bigint, item_id bigint, per_word double, item array<int>, status string, {_SEEDS_SCHEMA}"
    return items.join(counts_by_item, "item_no").mapInArrow(
        partial(_choose_seeds, total=total, search=search), schema
    )


def _word_counts(docs: DataFrame, word_filter: HashFilter) -> tuple[DataFrame, int]:
    """Return the corpus frequency (``uses``) of each ``word`` that passes the filter, and the total word count."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, hashes in _tokenize_and_hash(batches):
            batch_counts = np.bincount(words.code, minlength=len(hashes))
            matches = word_filter.passing(hashes)
            yield pa.record_batch(
                {"word": hashes.view(np.int64)[matches], "uses": batch_counts[matches]}
            )
            yield pa.record_batch(
                {
                    "word": pa.nulls(1, pa.int64()),
                    "uses": [len(words.code) - batch_counts[matches].sum()],
                }
            )

    by_word = (
        docs.select("text")
        .mapInArrow(count_words, "word bigint, uses bigint")
        .groupBy("word")
    )
    with frugal(docs.sparkSession):
        counts, metrics = stage_with_metrics(
            by_word.agg(F.sum("uses").alias("uses")), "word-counts", total=F.sum("uses")
        )
    return counts, metrics["total"] or 1


def _choose_seeds(
    batches: Iterable[pa.RecordBatch], total: int, search: DecontaminationConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = (batch[name].flatten().to_numpy() for name in ("words", "uses"))
        item_idx = batch["words"].value_parent_indices().to_numpy()
        lengths = batch["words"].value_lengths().to_numpy()
        is_short = lengths < search.min_words * batch["per_word"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        is_common = is_short & (
            np.multiply.reduceat(counts / (total + _UNSEEN_WORDS), offsets[:-1])
            > search.item_chance
        )
        width = np.minimum(lengths, search.seed_words)[item_idx]
        probs = np.ones(len(words))
        seeds = np.zeros(len(words), np.uint64)
        for step in range(search.seed_words):
            probs[step < width] *= np.roll(counts / total, -step)[step < width]
            seeds[step < width] = window_hashes(words.view(np.uint64), step + 1)[
                step < width
            ]
        starts = np.flatnonzero(
            (np.arange(len(words)) + width <= offsets[item_idx + 1])
            & (probs > 0)
            & ~is_common[item_idx]
        )
        probs = probs[starts]
        seed_item_idx = item_idx[starts]
        num_candidates = np.bincount(seed_item_idx, minlength=len(batch))
        median = probs[np.lexsort((probs, seed_item_idx))][
            lengths_to_offsets(num_candidates)[seed_item_idx]
            + num_candidates[seed_item_idx] // 2
        ]
        starts = starts[probs <= np.maximum(median, search.seed_chance)]
        yield (
            batch.select(["item_no", "item_id", "per_word"])
            .append_column(
                "item", _to_list_array(words.astype(np.int32), item_idx, len(batch))
            )
            .append_column(
                "status",
                np.select(
                    [is_common, num_candidates == 0],
                    ["too_common", "absent"],
                    "searched",
                ),
            )
            .append_column(
                "seeds", _build_seed_lists(seeds[starts], starts, item_idx, len(batch))
            )
        )


def _find_candidate_docs(
    batches: Iterable[pa.RecordBatch], seeds: HashFilter, widths: list[int]
) -> Iterator[pa.RecordBatch]:
    """Yield documents with n-grams that pass the seed filter, along with those n-grams and all their word hashes."""
    for batch, words, hashes in _tokenize_and_hash(batches):
        matched_ngrams = [np.empty(0, np.uint64)]
        starts = [np.empty(0, np.int64)]
        for width in widths:
            ngrams = window_hashes(hashes[words.code], width)[
                : max(len(words.code) - width + 1, 0)
            ]
            matches = seeds.passing(ngrams)
            starts.append(
                matches[words.text[matches] == words.text[matches + width - 1]]
            )
            matched_ngrams.append(ngrams[starts[-1]])
        order = np.argsort(starts := np.concatenate(starts))
        hits = _build_seed_lists(
            np.concatenate(matched_ngrams)[order], starts[order], words.text, len(batch)
        )
        batch = batch.append_column(
            "words",
            _to_list_array(hashes.astype(np.int32)[words.code], words.text, len(batch)),
        )
        yield batch.append_column("seeds", hits).take(np.unique(words.text[starts]))


def _extract_candidate_passages(
    candidate_docs: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Extract a span around each seed hit that fits the item at twice its length, merging overlapping spans."""
    margins = F.expr("2 * max(at) AS before"), F.expr("2 * max(length - at) AS after")
    hits = candidate_docs.select("suspect", F.inline("seeds"))
    joined = salted_join(
        hits,
        seeds.groupBy("seed", "item_no").agg(*margins),
        ["seed"],
        F.col("suspect"),
        "inner",
    )
    spans = joined.selectExpr(
        "suspect", "item_no", "greatest(at - before, 0) AS start", "at + after AS end"
    )
    window = Window.partitionBy("suspect", "item_no").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked_spans = spans.withColumn(
        "opens", F.when(F.col("start") >= F.zeroifnull(prev_max_end), F.col("start"))
    )
    grouped_spans = marked_spans.withColumn(
        "offset", F.max("opens").over(window)
    ).groupBy("suspect", "item_no", "offset")
    merged_spans = grouped_spans.agg(F.max("end").alias("end")).join(
        candidate_docs, "suspect"
    )
    passage_expr = "slice(words, int(offset) + 1, int(end - offset)) AS passage"
    return merged_spans.selectExpr(
        "suspect", "doc_id", "text_hash", "item_no", "offset", passage_expr
    )


def _align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align passages in buckets of the same item and similar length, padded with a sentinel that matches no word."""
    for batch in batches:
        passages, items = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("passage", "item")
        )
        buckets: dict[tuple[int, int], list[int]] = {}
        for idx, (passage, item_no) in enumerate(
            zip(passages, batch["item_no"].to_pylist())
        ):
            buckets.setdefault((item_no, len(passage).bit_length()), []).append(idx)
        score, start, end = results = np.zeros((3, batch.num_rows), np.int64)
        for indices in buckets.values():
            padded = np.full((len(indices), max(map(len, passages[indices]))), 2**32)
            for row, passage in zip(padded, passages[indices]):
                row[: len(passage)] = passage
            results[:, indices] = smith_waterman(items[indices[0]], padded)
        results[1:] += batch["offset"].to_numpy()
        yield batch.append_column("score", score).append_column(
            "start", start
        ).append_column("end", end)
