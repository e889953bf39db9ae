"""Exact substring deduplication using a compacted De Bruijn graph.

Each word k-gram is an edge from the node for its first k - 1 words to the node for its last k - 1, so a document is
a walk in the graph. An edge is a duplicate if it was traversed earlier; that earlier occurrence is its source.

1. Group visits by node, along with their incoming and outgoing edges. If both edges have the same source, the path
   does not branch and the visit is dropped. The remaining visits are junctions.
2. Join each junction to the previous one to compact the duplicate edges between them into one path. A path ends only
   where a walk diverges from its own source; otherwise many near-duplicates would fragment it into single edges.
3. Fetch and compare the words at each path's source position, and remove the verified passages.

Nodes and edges are identified by hashes. A collision never causes a word to be removed, and since both ends of a path
record its source, a duplicate is missed only if both ends collide.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from musterbook.llm.common.arrays import (
    rebatch_by_size,
    flag_possible_duplicates,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    window_hashes,
)
from musterbook.llm.common.exchange import reduce_records
from musterbook.llm.common.frames import select_id_and_text, stage_step
from musterbook.operators.joins import salted_join
from musterbook.workspace import release

# Edges at a node are distinguished by a hash of the word they add, using this many bits. Zero means no edge.
EDGE_BITS = 24

_CHUNK_BYTES = 4_000_000
_BYTES_PER_WORD = 6
_WORDS_PER_LANE = 50_000

_VISIT_DTYPE = np.dtype(
    [("key", "u8"), ("doc_id", "i8"), ("at", "u4"), ("entry", "u4"), ("exit", "u4")]
)
_JUNCTION_DTYPE = np.dtype(
    [
        ("doc_id", "i8"),
        ("at", "u4"),
        ("leaves", "u1"),
        ("source_id", "i8"),
        ("source_at", "u4"),
    ]
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _SPANS_TYPE,
    }
)


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    The corpus is ordered by document id, then word position. Text is split on ASCII whitespace.
    Returns one row per input row: ``doc_id``, ``text`` (the remaining words joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed`` (spans of zero-based word positions, end-exclusive).

    A null text has no words and is returned as an empty string. Rows with a null id are neither deduplicated nor used
    as sources. Duplicate rows are treated as one document and get the same result. For rows with the same id but
    different text, only true duplicates are removed, though some may be missed. Texts are never truncated.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    docs = select_id_and_text(docs)
    junctions = find_junctions(docs.dropna(), window)
    paths = stage_step(compact_paths(junctions, window), "paths")
    passages = stage_step(_fetch_source_passages(docs, paths), "quotes")
    release(junctions, paths)
    return docs.join(passages, "doc_id", "left").mapInArrow(
        partial(_remove_duplicate_spans, window=window),
        from_arrow_schema(_CLEANED_SCHEMA),
    )


def find_junctions(docs: DataFrame, window: int) -> DataFrame:
    """Find the nodes, by ``doc_id`` and word position, where a duplicate path starts (``leaves`` = 1) or ends (0)."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    emit_visits = partial(_emit_node_visits, node_words=window - 1, edge_bits=EDGE_BITS)
    return reduce_records(
        docs,
        emit_visits,
        _reduce_to_junctions,
        _VISIT_DTYPE,
        _JUNCTION_DTYPE,
        total_bytes // _BYTES_PER_WORD,
    )


def compact_paths(junctions: DataFrame, window: int) -> DataFrame:
    """Compact junctions into duplicate paths.

    Each path is ``words`` words long and maps ``start`` in ``doc_id`` to ``source_start`` in ``source_id``.
    """
    source = F.struct("source_id", (F.col("source_at") - F.col("at")).alias("shift"))
    by_position = junctions.repartition("doc_id").groupBy("doc_id", "at")
    nodes = by_position.agg(
        F.max(F.when(F.col("leaves") == 1, source)).alias("leaving"),
        F.max(F.when(F.col("leaves") == 0, source)).alias("arriving"),
    ).withColumn(
        "number", F.row_number().over(Window.partitionBy("doc_id").orderBy("at"))
    )
    tails = nodes.selectExpr("doc_id", "number", "at AS tail", "arriving")
    heads = nodes.selectExpr("doc_id", "number + 1 AS number", "at AS head", "leaving")
    candidate_sources = F.array_distinct(
        F.array_compact(F.array("leaving", "arriving"))
    )
    paths = tails.join(heads, ["doc_id", "number"], "left").select(
        "doc_id", "head", "tail", F.inline(candidate_sources)
    )
    start = F.greatest("head", -F.col("shift"), F.lit(0))
    return paths.where(start < F.col("tail")).select(
        "doc_id",
        start.alias("start"),
        (F.col("tail") - start + window - 1).alias("words"),
        "source_id",
        (start + F.col("shift")).alias("source_start"),
    )


def _emit_node_visits(
    batches: Iterable[pa.RecordBatch], node_words: int, edge_bits: int
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        texts = batch["text"].cast(pa.large_binary())
        hashes_by_doc = [
            np.fromiter(map(xxh3_64_intdigest, text.as_py().split()), np.uint64)
            for text in texts
        ]
        word_hashes = np.concatenate(hashes_by_doc)
        lengths = np.array([len(hashes) for hashes in hashes_by_doc])
        node_counts = np.where(lengths > node_words, lengths - node_words + 1, 0)
        node_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], node_counts)
        edge_hashes = (
            word_hashes % np.uint64(2**edge_bits - 1) + np.uint64(1)
        ).astype(np.uint32)
        visits = np.empty(len(node_starts), _VISIT_DTYPE)
        visits["key"] = window_hashes(word_hashes, node_words)[node_starts]
        visits["doc_id"] = np.repeat(batch["doc_id"].to_numpy(), node_counts)
        visits["at"] = concat_ranges(np.zeros_like(node_counts), node_counts)
        visits["entry"] = edge_hashes[node_starts - 1]
        visits["exit"] = edge_hashes.take(node_starts + node_words, mode="clip")
        doc_offsets = lengths_to_offsets(node_counts[node_counts > 0])
        visits["entry"][doc_offsets[:-1]] = visits["exit"][doc_offsets[1:] - 1] = 0
        yield visits


def _reduce_to_junctions(visits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return this batch's junctions and its unresolved visits, which keep only edges with no source in the batch."""
    is_candidate = flag_possible_duplicates(visits["key"])
    candidates = visits.compress(is_candidate)
    candidates = candidates.take(np.lexsort((candidates["at"], candidates["doc_id"])))
    node_ids = np.unique(candidates["key"], return_inverse=True)[1]
    entry_source, exit_source = (
        _find_source_visits(candidates, node_ids << 32 | candidates[field])
        for field in ("entry", "exit")
    )
    junctions = []
    for is_outgoing, source_idx in enumerate((entry_source, exit_source)):
        branch_idx = np.flatnonzero((entry_source != exit_source) & (source_idx >= 0))
        branches = candidates[branch_idx]
        sources = candidates[source_idx[branch_idx]]
        fields = [
            branches["doc_id"],
            branches["at"],
            np.full(len(branches), is_outgoing),
            sources["doc_id"],
            sources["at"],
        ]
        junctions.append(np.rec.fromarrays(fields, dtype=_JUNCTION_DTYPE))
    candidates["entry"][entry_source >= 0] = candidates["exit"][exit_source >= 0] = 0
    unresolved = [
        visits.compress(~is_candidate),
        candidates.compress((candidates["entry"] | candidates["exit"]) > 0),
    ]
    return np.concatenate(junctions), np.concatenate(unresolved)


def _find_source_visits(visits: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return, for each visit, the index of an earlier visit with the same edge, or -1 if it has no match or no edge.

    Visits must be in corpus order. The source is the first occurrence, unless the edge already occurred in the same
    document. In that case it is the most recent one, so that any number of loop iterations compact into one path.
    """
    order = np.argsort(edges, kind="stable")
    doc_id = visits["doc_id"][order]
    word_pos = visits["at"][order]
    is_first = is_run_start(edges[order])
    idx = np.arange(len(order))
    is_loop = ~is_first & ~is_run_start(doc_id) & is_run_start(word_pos)
    source_idx = np.where(is_loop, idx - 1, np.maximum.accumulate(idx * is_first))
    has_source = (edges[order].astype(np.uint32) > 0) & (
        (doc_id[source_idx] != doc_id) | (word_pos[source_idx] != word_pos)
    )
    sources = np.full(len(order), -1)
    sources[order[has_source]] = order[source_idx[has_source]]
    return sources


def _fetch_source_passages(docs: DataFrame, paths: DataFrame) -> DataFrame:
    """Collect the ``start`` position and source ``words`` of each path, grouped by document.

    Each source text is replicated once per salt (``lane``), and its salt count scales with the words requested from it.
    """
    salt_counts = paths.groupBy("source_id").agg(
        F.ceil(F.sum("words") / _WORDS_PER_LANE).alias("lanes")
    )
    with_salt_counts = salted_join(
        paths, salt_counts, ["source_id"], F.col("doc_id"), "inner"
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("lanes")).alias("lane")
    path = F.struct("doc_id", "start", "source_start", "words")
    requests = with_salt_counts.groupBy("source_id", salt).agg(
        F.collect_list(path).alias("paths")
    )
    sources = docs.withColumnRenamed("doc_id", "source_id").join(
        salt_counts, "source_id"
    )
    replicated_sources = sources.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    sources_with_paths = replicated_sources.join(
        requests, ["source_id", "lane"]
    ).select("text", "paths")
    passages = sources_with_paths.mapInArrow(
        _extract_passages, "doc_id bigint, start bigint, words binary"
    )
    return passages.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "words")).alias("quotes")
    )


def _extract_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    passages, buffered_bytes = [], 0
    for batch in batches:
        for text, paths in zip(batch["text"].cast(pa.large_binary()), batch["paths"]):
            words = (text.as_py() or b"").split()
            for path in paths.as_py():
                passage = b" ".join(
                    words[path["source_start"] : path["source_start"] + path["words"]]
                )
                passages.append(
                    {"doc_id": path["doc_id"], "start": path["start"], "words": passage}
                )
                buffered_bytes += len(passage)
            if buffered_bytes > _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(passages)
                passages, buffered_bytes = [], 0
    if passages:
        yield pa.RecordBatch.from_pylist(passages)


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches, "text", _CHUNK_BYTES):
        cleaned_rows = []
        for row in batch.to_pylist():
            words = (row["text"] or "").encode().split()
            spans = (
                span
                for passage in row["quotes"] or ()
                for span in _find_matching_spans(words, passage, window)
            )
            retained_words = []
            removed_spans = []
            position = 0
            for start, end in sorted(spans):
                if start > position or not removed_spans:
                    retained_words += words[position:start]
                    removed_spans.append({"start": start})
                position = removed_spans[-1]["end"] = max(position, end)
            retained_words += words[position:]
            counts = {
                "n_words": len(words),
                "n_removed": len(words) - len(retained_words),
            }
            cleaned_rows.append(
                {
                    "doc_id": row["doc_id"],
                    "text": b" ".join(retained_words),
                    **counts,
                    "removed": removed_spans,
                }
            )
        yield pa.RecordBatch.from_pylist(cleaned_rows, _CLEANED_SCHEMA)


def _find_matching_spans(
    words: list[bytes], passage: dict, window: int
) -> list[tuple[int, int]]:
    """Return the spans of at least ``window`` words where the text matches the source passage."""
    start = passage["start"]
    source_words = passage["words"].split()
    doc_words = words[start : start + len(source_words)]
    mismatches = (
        []
        if doc_words == source_words
        else [i for i, word in enumerate(doc_words) if word != source_words[i]]
    )
    span_bounds = zip([-1, *mismatches], [*mismatches, len(doc_words)])
    return [
        (start + left + 1, start + right)
        for left, right in span_bounds
        if right - left > window
    ]
