"""Mix sources to target weights when a document may belong to several sources.

Documents with the same set of sources (their *pattern*) are interchangeable, so the corpus is first aggregated by
pattern. A minimum-cost flow then routes each pattern's tokens to the quotas of its sources. Each epoch over a pattern
costs more than the previous one, so nothing is repeated while unused text could be used instead, and repeats are spread
evenly. Finally, each pattern's documents are arranged in seeded order as a cyclic token sequence, and each source is
allocated a contiguous range of it. When a range ends inside a long document, the resulting gap is closed by adding or
removing shorter documents that fit.
"""

from collections import Counter, deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, cycle, pairwise
from math import isqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.errors import DataCheckError
from musterbook.llm.common.frames import (
    content_hash,
    create_literal_df,
    stage_step,
    unwrap_row,
    wrap_row,
)
from musterbook.llm.common.ordering import slice_count, hash_to_slice, with_prefix_sum
from musterbook.workspace import release

Source = str | None
SourcePattern = tuple[Source, ...]
Flows = dict[SourcePattern, dict[Source, int]]

# Number of times the cost of a pattern's tokens increases per epoch.
COST_STEPS_PER_EPOCH = 16

# Maximum number of candidate documents tried per gap. This bounds the broadcast size per token range.
CANDIDATES_PER_GAP = 64


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Weight per source, or a function that returns weights for the sources present. Sources without a
            weight get no tokens.
        budget: Size of the mix, as a multiple of the corpus size.
        max_epochs: Maximum number of times a document may be used, across all of its sources.
        seed: Random seed for document selection.
        max_patterns: Maximum number of distinct patterns. The flow is solved on the driver from one row per pattern,
            so a corpus with more is rejected.
    """

    weights: (
        Mapping[Source, float] | Callable[[Iterable[Source]], Mapping[Source, float]]
    )
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 0
    max_patterns: int = 100_000


class MixResult(NamedTuple):
    """The ``documents`` with their copy counts, and per-source ``quotas``: ``source_size``, ``target``, ``routed``."""

    documents: DataFrame
    quotas: DataFrame


def mix_sources(
    docs: DataFrame, sources: Column, size: Column, config: MixConfig
) -> MixResult:
    """Sample whole documents so that each source's token count approximates its target.

    ``sources`` is a document's array of source names and ``size`` is its token count. Each row gets ``copies``, the
    number of times it is used, and ``credits``, the breakdown of those copies by source. Per pattern, a source's
    selected tokens differ from its routed tokens by less than the largest document, and by far less when short
    documents can close the gap. A source is routed less than its target only when sources compete for the same
    documents and ``max_epochs`` prevents meeting every target.

    A null name is treated as a regular source; rows with a null or empty array have no source and are not selected. A
    null or negative size counts as 0. Duplicate rows are separate documents, and rows without an id are ordered by
    their content hash.
    """
    source_names = F.sort_array(
        F.array_distinct(F.coalesce(sources.cast("array<string>"), F.array()))
    )
    wrapped = wrap_row(
        docs,
        pattern=source_names,
        size=F.greatest(size.cast("bigint"), F.lit(0)),
        content=content_hash(docs),
    )
    sort_hash = F.xxhash64(
        F.lit(config.seed), F.coalesce(F.col("row.doc_id").cast("bigint"), "content")
    )
    wrapped = wrapped.withColumns(
        {"draw": sort_hash, "slice": hash_to_slice(sort_hash, slice_count(docs))}
    )
    doc_sizes = stage_step(wrapped.drop("row"), "document-sizes")
    slice_totals = stage_step(
        doc_sizes.groupBy("pattern", "slice").agg(F.sum("size").alias("amount")),
        "pattern-slices",
    )

    supply = _pattern_sizes(slice_totals, config.max_patterns)
    source_sizes = _sum_flows_by_source(
        {pattern: dict.fromkeys(pattern, tokens) for pattern, tokens in supply.items()}
    )
    weights = (
        config.weights(source_sizes) if callable(config.weights) else config.weights
    )
    caps = {
        source: config.max_epochs * tokens for source, tokens in source_sizes.items()
    }
    targets = capped_shares(
        Fraction(config.budget) * sum(supply.values()), weights, caps
    )
    flows = route_tokens(
        supply,
        {source: round(target) for source, target in targets.items()},
        config.max_epochs,
    )

    allocations = _build_allocations(docs.sparkSession, flows)
    allocations = stage_step(
        _correct_allocations(
            _select_documents(doc_sizes, slice_totals, allocations),
            allocations,
            config.max_epochs,
        ),
        "tapes",
    )
    release(doc_sizes)

    routed = _sum_flows_by_source(flows)
    quotas = [
        (source, source_sizes[source], float(targets[source]), routed[source])
        for source in source_sizes
    ]
    return MixResult(
        unwrap_row(
            _select_documents(wrapped, slice_totals, allocations), "copies", "credits"
        ),
        create_literal_df(
            docs.sparkSession,
            quotas,
            "source string, source_size bigint, target double, routed bigint",
        ),
    )


def repeat_documents(documents: DataFrame) -> DataFrame:
    """Explode ``MixResult.documents`` into one row per copy, with a 1-based ``copy`` number."""
    return documents.filter("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def cycling_weights(
    *weights: float,
) -> Callable[[Iterable[Source]], dict[Source, float]]:
    """Return a function that assigns the weights round-robin to sources sorted by code point, nulls last."""
    return lambda sources: dict(
        zip(sorted(sources, key=lambda name: (name is None, name)), cycle(weights))
    )


def capped_shares(
    budget: Fraction, weights: Mapping[Source, float], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split a budget by weight, redistributing any excess over a source's cap until no source exceeds its cap."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    shares = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        shares[source] = min(
            budget * positive_weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget -= shares[source]
        remaining_weight -= positive_weights[source]
    return shares


def route_tokens(
    supply: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> Flows:
    """Compute the min-cost max-flow from patterns to their sources' quotas, with a convex cost for repetition.

    Only the arcs into a pattern have a cost, so successive shortest paths reduces to opening these arcs in cost order
    and augmenting along any residual path, which may reroute other patterns' tokens to other sources.
    """
    flows: Flows = {pattern: dict.fromkeys(pattern, 0) for pattern in supply}
    patterns_by_source: dict[Source, list[SourcePattern]] = {}
    for pattern in supply:
        for source in pattern:
            patterns_by_source.setdefault(source, []).append(pattern)
    demand = {source: quotas.get(source, 0) for source in patterns_by_source}
    exhausted = set()
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        for pattern, tokens in supply.items():
            available = tokens * step // COST_STEPS_PER_EPOCH - sum(
                flows[pattern].values()
            )
            while available and (
                path := _augmenting_path(
                    pattern, flows, patterns_by_source, demand, exhausted
                )
            ):
                first_source, reroutes, last_source = path
                amount = min(
                    available,
                    demand[last_source],
                    *(flows[other][old] for other, old, _ in reroutes),
                )
                flows[pattern][first_source] += amount
                for other, old, new in reroutes:
                    flows[other][old] -= amount
                    flows[other][new] += amount
                demand[last_source] -= amount
                available -= amount
    return flows


def _augmenting_path(
    pattern: SourcePattern,
    flows: Flows,
    patterns_by_source: Mapping[Source, Sequence[SourcePattern]],
    demand: Mapping[Source, int],
    exhausted: set[Source],
) -> tuple[Source, list[tuple[SourcePattern, Source, Source]], Source] | None:
    """Find an augmenting path from ``pattern`` to a source with unmet demand, using breadth-first search.

    Return the source that receives the pattern's tokens, the reroutes of other patterns that free capacity there, and
    the source whose total increases, or None if there is no path. A source that cannot reach any unmet demand never
    will, so it is added to ``exhausted``.
    """
    queue = deque((source, [], source) for source in pattern if source not in exhausted)
    seen = set(pattern)
    while queue:
        first_source, reroutes, source = queue.popleft()
        if demand[source]:
            return first_source, reroutes, source
        for other in patterns_by_source[source]:
            for next_source in other if flows[other][source] else ():
                if next_source not in seen and next_source not in exhausted:
                    seen.add(next_source)
                    queue.append(
                        (
                            first_source,
                            [*reroutes, (other, source, next_source)],
                            next_source,
                        )
                    )
    exhausted |= seen
    return None


def _pattern_sizes(
    slice_totals: DataFrame, max_patterns: int
) -> dict[SourcePattern, int]:
    patterns = (
        slice_totals.groupBy("pattern")
        .agg(F.sum("amount"))
        .orderBy("pattern")
        .take(max_patterns + 1)
    )
    if len(patterns) > max_patterns:
        raise DataCheckError(
            f"the documents have over {max_patterns} different sets of sources; merge small sources"
        )
    return {tuple(pattern): tokens for pattern, tokens in patterns}


def _sum_flows_by_source(flows: Flows) -> Counter[Source]:
    totals = Counter()
    for amounts in flows.values():
        totals.update(amounts)
    return totals


def _build_allocations(spark: SparkSession, flows: Flows) -> DataFrame:
    """Build one row per pattern, with its sources' token ranges in ``stretches`` and empty ``corrections``."""
    allocations = []
    for pattern, amounts in flows.items():
        ranges = zip(amounts, pairwise(accumulate(amounts.values(), initial=0)))
        allocations.append(
            (
                list(pattern),
                [
                    (source, start, end)
                    for source, (start, end) in ranges
                    if start < end
                ],
            )
        )
    schema = "pattern array<string>, stretches array<struct<source: string, start: bigint, end: bigint>>"
    empty_corrections = F.array().cast(
        "array<struct<source: string, before: bigint, change: int>>"
    )
    return create_literal_df(spark, allocations, schema).withColumn(
        "corrections", empty_corrections
    )


def _correct_allocations(
    selected: DataFrame, allocations: DataFrame, max_epochs: int
) -> DataFrame:
    """Populate ``corrections``, each of which adds or removes one copy of a document (keyed by offset) for a source.

    Candidates are tried in a second seeded order and greedily accepted if they fit the remaining gap, so the gap never
    grows. Each document is a candidate for only one of its sources, which keeps it within ``max_epochs``.
    """
    routed = allocations.selectExpr("pattern", "inline(stretches)").selectExpr(
        "pattern", "source", "end - start AS gap"
    )
    credits = selected.selectExpr("pattern", "size", "inline(credits)")
    deltas = routed.union(credits.selectExpr("pattern", "source", "-copies * size"))
    gaps = deltas.groupBy(F.struct("pattern", "source").alias("stretch")).agg(
        F.sum("gap").alias("gap")
    )

    source = F.expr(
        "get(stretches, int(pmod(draw, greatest(size(stretches), 1)))).source AS source"
    )
    candidates = selected.withColumn("stretch", F.struct("pattern", source)).join(
        F.broadcast(gaps), "stretch"
    )
    is_eligible = f"if(gap > 0, copies < {max_epochs}, exists(credits, credit -> credit.source <=> stretch.source))"
    top_candidates = _top_correction_candidates(
        candidates.filter(f"size BETWEEN 1 AND abs(gap) AND {is_eligible}")
    )
    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("turn", "size", "before"))
    ).alias("tries")
    by_range = top_candidates.groupBy("stretch", "gap").agg(sorted_candidates)

    def make_state(remaining: Column, offsets: Column) -> Column:
        return F.struct(remaining.alias("room"), offsets.alias("places"))

    def accept_if_fits(acc: Column, document: Column) -> Column:
        updated = make_state(
            acc.room - document["size"], F.array_append(acc.places, document.before)
        )
        return F.when(document["size"] <= acc.room, updated).otherwise(acc)

    final_state = F.aggregate(
        "tries",
        make_state(F.abs("gap"), F.array().cast("array<bigint>")),
        accept_if_fits,
    )
    accepted = by_range.select(
        "stretch.*",
        F.sign("gap").cast("int").alias("change"),
        final_state.places.alias("places"),
    )
    by_pattern = accepted.withColumn("before", F.explode("places")).groupBy("pattern")
    pattern_corrections = by_pattern.agg(
        F.collect_list(F.struct("source", "before", "change")).alias("found")
    )
    corrections = F.coalesce("found", "corrections").alias("corrections")
    return allocations.join(pattern_corrections, "pattern", "left").select(
        "pattern", "stretches", corrections
    )


def _top_correction_candidates(candidates: DataFrame) -> DataFrame:
    """Select the top candidates per token range. A salted first pass avoids skew from large sources."""
    salt = F.pmod("slice", F.lit(isqrt(slice_count(candidates))))
    for partition_cols in (["stretch", salt], ["stretch"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.xxhash64("draw"), "before")
        )
        candidates = candidates.withColumn("turn", rank).filter(
            F.col("turn") <= CANDIDATES_PER_GAP
        )
    return candidates


def _select_documents(
    docs: DataFrame, slice_totals: DataFrame, allocations: DataFrame
) -> DataFrame:
    """Assign a source one copy of a document each time its range covers the document's midpoint, plus corrections."""
    with_offsets = with_prefix_sum(
        docs, slice_totals, ["pattern"], ["draw", "content"], F.col("size")
    )
    with_offsets = with_offsets.join(F.broadcast(allocations), "pattern")

    def count_copies_before(offset: Column) -> Column:
        midpoint = 2 * F.col("before") + F.col("size")
        period = 2 * F.col("total")
        return F.call_function(
            "div", 2 * offset - F.least(midpoint, period - 1) + period - 1, period
        )

    def build_credit(token_range: Column) -> Column:
        def apply_correction(copies: Column, correction: Column) -> Column:
            is_match = (
                correction.source.eqNullSafe(token_range.source)
                & (correction.before == F.col("before"))
                & (F.col("size") > 0)
            )
            return copies + F.when(is_match, correction.change).otherwise(0)

        copies = F.aggregate(
            "corrections",
            count_copies_before(token_range.end)
            - count_copies_before(token_range.start),
            apply_correction,
        )
        return F.struct(token_range.source.alias("source"), copies.alias("copies"))

    with_credits = with_offsets.withColumn(
        "credits",
        F.filter(
            F.transform("stretches", build_credit), lambda credit: credit.copies > 0
        ),
    )
    return with_credits.withColumn(
        "copies",
        F.aggregate("credits.copies", F.lit(0).cast("bigint"), lambda a, b: a + b),
    )
