"""Ranked lexical search (integer BM25) over an inverted index stratified by document length.

A term's impact on a document depends only on its term frequency, tf, and on the document's length normaliser, m.
Documents with equal m therefore form a *stratum*, within which a term's postings are grouped into *runs* of equal tf,
in descending order. Impacts are computed once per run. Summing the first run's impact for each query term gives an
upper bound on all scores in the stratum; a query scans strata by descending bound and prunes those that cannot reach
its top k.

The index is split into bounded-size segments within each input partition, so building it needs no shuffle, and skewed
strata or terms are distributed like any other. Results are exact.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.llm.common.arrays import (
    TokenizedTexts,
    rebatch_by_key,
    rebatch_by_size,
    concat_bytes,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)
from musterbook.llm.common.frames import (
    frugal,
    select_id_and_text,
    create_literal_df,
    stage_step,
)
from musterbook.llm.common.ranking import (
    TopKCandidates,
    iter_query_blocks,
    top_k_per_query,
)
from musterbook.operators.columns import union_by_name
from musterbook.operators.partitions import estimated_bytes, shuffle_partitions
from musterbook.workspace import release, attach_staged_tables

# A term is a sequence of ASCII letters, digits and non-ASCII characters. Only A-Z is lower-cased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_NORMALIZATION_TABLE = bytes(
    byte if re.match(TERM_PATTERN, chr(byte)) else ord(" ") for byte in range(256)
).lower()

# Within a segment, documents are sorted by stratum and identified by position.
_POSITION = np.dtype("<u2")
_POSITION_BITS = 16
_POSITION_MASK = 0xFFFF
_RUN_DTYPE = np.dtype([("tf", "<u4"), ("length", _POSITION)])

# Fractions of a segment's strata after which a query refreshes its top-k score threshold.
_SCAN_FRACTIONS = (0, 0.1, 0.4, 1)

_POSTINGS_PER_CHUNK = 1_000_000
_BYTES_PER_TASK = 64_000_000
_INDEX_SCHEMA = (
    "segment bigint, term string, df bigint, runs binary, positions binary, "
    "doc_ids array<bigint>, normalisers array<bigint>"
)


class _QueryBlock(NamedTuple):
    """A block of query items, with one (``item``, ``term``) index pair per distinct term in each item."""

    item_ids: np.ndarray
    item: np.ndarray
    term: np.ndarray
    term_weights: np.ndarray


def index_documents(
    docs: DataFrame, b_percent: int = 50, segment_bytes: int = 8_000_000
) -> DataFrame:
    """Build a full-text inverted index, as a DataFrame that can be persisted and searched repeatedly.

    The index has one row per segment and term, plus a header row with the empty term that lists the segment's
    documents. Given N documents with L tokens in total, a document with n tokens has m = 100 - b + (b n N div L).

    Rows with a null id, or whose text is null, empty or has no terms, are dropped and do not count towards N. A text
    larger than a segment is not split. Rows are not deduplicated: each is counted and returned as its own document.
    """
    texts = select_id_and_text(docs).dropna()
    lengths = texts.select("text").mapInArrow(_document_lengths, "n bigint")
    with frugal(docs.sparkSession):
        num_docs, num_tokens = lengths.agg(
            F.count_if(F.col("n") > 0), F.sum("n")
        ).first()

    def build_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = rebatch_by_size(
            batches,
            "text",
            segment_bytes,
            per_row=math.ceil(segment_bytes / _POSITION_MASK),
        )
        for chunk in chunks:
            words = tokenize_terms(chunk["text"])
            if len(words.code):
                n, length_idx = np.unique(np.bincount(words.text), return_inverse=True)
                m = np.array(
                    [
                        100 - b_percent + b_percent * length * num_docs // num_tokens
                        for length in n.tolist()
                    ]
                )
                nonempty = np.flatnonzero(n[length_idx])
                yield from _build_segment(
                    chunk,
                    words,
                    nonempty[np.argsort(m[length_idx[nonempty]], kind="stable")],
                    m[length_idx],
                )

    return texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        build_segments, _INDEX_SCHEMA
    )


def search(
    index: DataFrame,
    items: DataFrame,
    k: int = 50,
    k1_tenths: int = 20,
    block_bytes: int = 2**24,
) -> DataFrame:
    """Return the top ``k`` matches (``rank``, ``doc_id``, ``score``) scoring above 0 per ``item_id`` and ``text``.

    The score is the sum of w (10^9 tf div (1000 tf + k1 m)) over the item's distinct terms, where w is the floor of
    1000 ln((2 N + 2) / (2 df + 1)). Ties are broken by ascending ``doc_id``. Rows with the same ``item_id`` are merged
    into one item with the union of their terms; items with no id, no text or no indexed term return no rows. There is
    no limit on item length or count; the index is scanned once per ``block_bytes`` of query text and top-k candidates.
    """
    valid_items = items.select(
        F.col("item_id").cast("bigint"), F.col("text").cast("string")
    ).dropna()
    results = [
        create_literal_df(
            index.sparkSession,
            [],
            "item_id bigint, rank int, doc_id bigint, score bigint",
        )
    ]
    for block in iter_query_blocks(
        valid_items, "item_id", F.octet_length("text") + 16 * k, block_bytes
    ):
        postings, queries = _lookup_postings(index, block)
        num_partitions = max(
            shuffle_partitions(postings), estimated_bytes(postings) // _BYTES_PER_TASK
        )
        by_segment = postings.repartitionByRange(
            num_partitions, "segment"
        ).sortWithinPartitions("segment", "term_no")
        rank_partition = partial(
            _rank_segments, queries=queries, k=k, k1_tenths=k1_tenths
        )
        candidates = by_segment.mapInArrow(
            rank_partition, "item_id bigint, doc_id bigint, score bigint"
        )
        results.append(
            stage_step(
                top_k_per_query(
                    candidates, ["item_id"], [F.desc("score"), "doc_id"], k
                ),
                "ranked",
            )
        )
        release(postings)
    return attach_staged_tables(union_by_name(*results), *results)


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into normalised terms. The input must not contain nulls."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(concat_bytes(texts).translate(_NORMALIZATION_TABLE)),
    ]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    is_term = codes != pc.index(encoded.dictionary, "").as_py()
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_term],
        pc.list_parent_indices(tokens).to_numpy()[is_term],
    )


def _document_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count. Counting token start bytes is many times faster than regex matching."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        in_term = np.frombuffer(
            concat_bytes(batch["text"]).translate(_NORMALIZATION_TABLE), np.uint8
        ) != ord(" ")
        follows_term = np.append(False, in_term)
        follows_term[offsets] = False
        yield pa.record_batch(
            {
                "n": np.diff(
                    np.searchsorted(
                        np.flatnonzero(in_term & ~follows_term[:-1]), offsets
                    )
                )
            }
        )


def _build_segment(
    chunk: pa.RecordBatch, words: TokenizedTexts, order: np.ndarray, m: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the index rows for one chunk. ``order`` holds its document indices, sorted by length normaliser."""
    position = np.zeros(len(m), np.int64)
    position[order] = np.arange(len(order))
    pairs, tf = np.unique(
        words.code << _POSITION_BITS | position[words.text], return_counts=True
    )
    term = pairs >> _POSITION_BITS
    position = pairs & _POSITION_MASK
    posting_list_id = np.cumsum(is_run_start(term) | is_run_start(m[order][position]))
    negated_tfs = np.unique(-tf)
    run = posting_list_id << _POSITION_BITS | np.searchsorted(negated_tfs, -tf)
    run, position = np.divmod(
        np.sort(run << _POSITION_BITS | position), _POSITION_MASK + 1
    )
    run_starts, term_starts = (
        np.append(np.flatnonzero(is_run_start(key)), len(key)) for key in (run, term)
    )
    runs = np.rec.fromarrays(
        [-negated_tfs[run[run_starts[:-1]] & _POSITION_MASK], np.diff(run_starts)],
        dtype=_RUN_DTYPE,
    )

    def build_batch(
        terms: pa.Array,
        doc_freq: np.ndarray,
        postings: list | None = None,
        header: list | None = None,
    ):
        postings = postings or [pa.nulls(len(doc_freq), pa.binary())] * 2
        header = header or [pa.nulls(len(doc_freq), pa.list_(pa.int64()))] * 2
        columns = [
            pa.repeat(chunk["row"][0], len(doc_freq)),
            terms.cast(pa.string()),
            doc_freq,
            *postings,
            *header,
        ]
        return pa.record_batch(
            columns, names=[column.split()[0] for column in _INDEX_SCHEMA.split(", ")]
        )

    yield build_batch(
        pa.array([""]),
        [len(order)],
        header=[[chunk["doc_id"].to_numpy()[order]], [m[order]]],
    )
    packed = [
        _to_binary_array(runs, np.searchsorted(run_starts, term_starts)),
        _to_binary_array(position.astype(_POSITION), term_starts),
    ]
    yield build_batch(
        words.vocabulary.take(term[term_starts[:-1]]),
        np.diff(term_starts),
        postings=packed,
    )


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _lookup_postings(
    index: DataFrame, block: pa.Table
) -> tuple[DataFrame, _QueryBlock]:
    """Return the staged index rows for a block's terms, along with the encoded queries.

    Terms are numbered from 1. Number 0 is the empty term, whose document frequency is N.
    """
    words = tokenize_terms(block["text"].combine_chunks())
    item_ids, item = np.unique(block["item_id"].to_numpy(), return_inverse=True)
    unique_codes, term = np.unique(words.code, return_inverse=True)
    query_terms = pa.concat_arrays(
        [pa.array([""]), words.vocabulary.take(unique_codes).cast(pa.string())]
    )
    vocabulary = index.sparkSession.createDataFrame(
        pa.table({"term": query_terms, "term_no": np.arange(len(query_terms))})
    )
    postings = stage_step(
        index.join(F.broadcast(vocabulary), "term").drop("term"), "postings"
    )
    term_stats = postings.groupBy("term_no").agg(F.sum("df").alias("df")).toArrow()
    doc_freq = np.bincount(
        term_stats["term_no"].to_numpy(), term_stats["df"].to_numpy(), len(query_terms)
    )
    weights = np.floor(
        1000 * np.log((2 * doc_freq[0] + 2) / (2 * doc_freq + 1))
    ).astype(np.int64)
    item, term = np.divmod(
        np.unique(item[words.text] * len(query_terms) + term + 1), len(query_terms)
    )
    return postings, _QueryBlock(item_ids, item, term, weights)


def _rank_segments(
    batches: Iterable[pa.RecordBatch], queries: _QueryBlock, k: int, k1_tenths: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's top-k candidates. They carry over between segments, so pruning improves during the scan."""
    top_k = TopKCandidates(np.ones(len(queries.item_ids), np.int64), k)
    for rows in rebatch_by_key(batches, "segment"):
        segment = _StratifiedPostings(rows, queries.term_weights, k1_tenths)
        item_costs = np.bincount(queries.item, segment.df[queries.term]) + len(
            segment.doc_ids
        )
        chunk_ids = (np.cumsum(item_costs) // _POSTINGS_PER_CHUNK)[queries.item]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(chunk_ids)), len(chunk_ids)]
        ):
            segment.visit(queries.item[start:end], queries.term[start:end], top_k)
    item, scores, doc_ids = top_k.entries()
    yield pa.record_batch(
        {"item_id": queries.item_ids[item], "doc_id": doc_ids, "score": scores}
    )


class _StratifiedPostings:
    """One segment's postings for a query block's terms, with one posting list per term and stratum."""

    def __init__(self, rows: pa.RecordBatch, term_weights: np.ndarray, k1_tenths: int):
        self.doc_ids, m = (
            rows[name][0].values.to_numpy() for name in ("doc_ids", "normalisers")
        )
        rows, stratum = rows[1:], np.cumsum(is_run_start(m)) - 1
        runs = np.frombuffer(concat_bytes(rows["runs"]), _RUN_DTYPE)
        self._positions = np.frombuffer(concat_bytes(rows["positions"]), _POSITION)
        term = np.repeat(
            rows["term_no"].to_numpy(),
            pc.binary_length(rows["runs"]).to_numpy() // _RUN_DTYPE.itemsize,
        )
        run_starts = lengths_to_offsets(runs["length"])
        tf = runs["tf"].astype(np.int64)
        first_doc = self._positions[run_starts[:-1]]
        impact = term_weights[term] * (
            10**9 * tf // (1000 * tf + k1_tenths * m[first_doc])
        )
        first_runs = np.flatnonzero(
            is_run_start(term) | is_run_start(stratum[first_doc])
        )
        self.df = np.bincount(term, runs["length"], len(term_weights))
        self._impacts = np.repeat(impact, runs["length"])
        self._strata = stratum[-1] + 1
        self._lists_of_term = lengths_to_offsets(
            np.bincount(term[first_runs], minlength=len(term_weights))
        )
        self._list_starts = np.append(run_starts[first_runs], run_starts[-1])
        self._list_strata = stratum[first_doc[first_runs]]
        self._list_bounds = impact[first_runs]

    def visit(self, item: np.ndarray, term: np.ndarray, top_k: TopKCandidates) -> None:
        """Score documents and update ``top_k``, pruning strata whose upper bound is below an item's threshold.

        All of an item's terms must be passed in the same call.
        """
        items, row = np.unique(item, return_inverse=True)
        list_ids, row = _expand_ranges(self._lists_of_term, term, row)
        cell = row * self._strata + self._list_strata[list_ids]
        bounds = _sums(cell, self._list_bounds[list_ids], len(items), self._strata)
        scan_rank = np.argsort(np.argsort(-bounds, axis=1), axis=1) / self._strata
        for start, end in pairwise(_SCAN_FRACTIONS):
            threshold = top_k.floor[items, None]
            should_scan = (
                (start <= scan_rank) & (scan_rank < end) & (bounds >= threshold)
            ).ravel()[cell]
            postings, base = _expand_ranges(
                self._list_starts,
                list_ids[should_scan],
                row[should_scan] * len(self.doc_ids),
            )
            scores = _sums(
                base + self._positions[postings],
                self._impacts[postings],
                len(items),
                len(self.doc_ids),
            )
            item_idx, position = np.nonzero(scores >= threshold)
            top_k.offer(
                items[item_idx], scores[item_idx, position], self.doc_ids[position]
            )


def _expand_ranges(
    offsets: np.ndarray, range_ids: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the selected offset ranges into element indices, each paired with its range's label."""
    lengths = offsets[range_ids + 1] - offsets[range_ids]
    return concat_ranges(offsets[range_ids], lengths), np.repeat(labels, lengths)


def _sums(cell: np.ndarray, amounts: np.ndarray, rows: int, columns: int) -> np.ndarray:
    sums = np.zeros(rows * columns, np.int64)
    np.add.at(sums, cell, amounts)
    return sums.reshape(rows, columns)
