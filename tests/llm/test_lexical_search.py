import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from musterbook.llm import lexical_search
from musterbook.llm.common.ranking import TopKCandidates
from musterbook.llm.jobs import ranked_search
from musterbook.llm.lexical_search import index_documents, search
from tests.llm.support import get_executed_plan, generate_text, table
from tests.support import to_multiset, run_reference_sql

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(docs, items, k, k1_tenths=20, b=50):
    doc_terms = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in docs
        if doc_id is not None and extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in doc_terms)
    doc_freq = Counter(term for _, counts in doc_terms for term in counts)
    for item_id in {item_id for item_id, _ in items} - {None}:
        query_terms = {
            term
            for query_id, text in items
            if query_id == item_id
            for term in extract_terms(text)
        }
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(doc_terms) + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query_terms
        }
        scored = []
        for doc_id, counts in doc_terms:
            length_norm = k1_tenths * (
                100 - b + b * counts.total() * len(doc_terms) // total_terms
            )
            impacts = (
                idf.get(term, 0) * (10**9 * tf // (1000 * tf + length_norm))
                for term, tf in counts.items()
            )
            scored.append((-sum(impacts), doc_id))
        top_k = enumerate(sorted(scored)[:k], 1)
        yield from (
            (item_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k if score
        )


def test_job_matches_reference_sql(spark, medium_data):
    assert to_multiset(ranked_search(spark, medium_data)) == to_multiset(
        run_reference_sql(medium_data, "ranked_search")
    )


@pytest.mark.parametrize(
    ("segment_bytes", "block_bytes", "k1_tenths", "b"),
    [(3000, 1500, 12, 75), (10**7, 10**7, 20, 0)],
)
def test_stored_index_matches_brute_force_across_segment_sizes(
    spark, tmp_path, segment_bytes, block_bytes, k1_tenths, b
):
    docs = [
        (
            doc_id,
            generate_text(doc_id, doc_id % 90) if doc_id % 3 else generate_text(1, 30),
        )
        for doc_id in range(-50, 400)
    ]
    items = [(item_id, generate_text(item_id, 1 + item_id)) for item_id in range(15)]
    index = index_documents(table(spark, docs), b, segment_bytes)
    assert "hashpartitioning" not in get_executed_plan(index)
    index.write.parquet(f"{tmp_path}/index")
    actual = search(
        spark.read.parquet(f"{tmp_path}/index"),
        table(spark, items, ITEMS_SCHEMA),
        7,
        k1_tenths,
        block_bytes,
    )
    assert to_multiset(actual) == to_multiset(brute_force(docs, items, 7, k1_tenths, b))


def test_handles_edge_case_documents_and_items(spark):
    texts = [
        None,
        "",
        " ?! ",
        "Élan élan ÉLAN",
        "élan\0vital_1",
        "a\xa0b 😀",
        "echo " * 70_000,
        generate_text(1, 300_000),
    ]
    docs = [
        *enumerate(texts),
        (4, texts[4]),
        (4, "vital"),
        (None, "élan"),
        (2**63 - 1, "VITAL"),
        (9, "vital"),
    ]
    items = [
        (1, None),
        (2, ""),
        (3, "unheard"),
        (None, "élan"),
        (5, "Vital, vital!"),
        (6, "ÉLAN"),
        (6, "😀 echo b"),
    ]
    items += [(7, texts[7]), (5, "Vital, vital!")]
    conflicting_cols = dict.fromkeys(["score", "row", "rank", "term"], F.lit("own"))
    index = index_documents(
        table(spark, docs).withColumns(conflicting_cols), segment_bytes=1000
    )
    expected = list(brute_force(docs, items, 50))
    assert [row[2] for row in expected if row[0] == 5] == [4, 4, 4, 9, 2**63 - 1]
    assert to_multiset(
        search(index, table(spark, items, ITEMS_SCHEMA).withColumns(conflicting_cols))
    ) == to_multiset(expected)
    assert search(index, table(spark, items[:4], ITEMS_SCHEMA)).isEmpty()
    assert search(
        index_documents(table(spark, docs[:3])), table(spark, items, ITEMS_SCHEMA)
    ).isEmpty()


def test_segment_document_count_stays_within_position_limit(spark):
    docs = spark.range(0, 140_000, 1, 1).selectExpr(
        "id AS doc_id", "if(id IN (5, 139999), 'b', 'a') AS text"
    )
    actual = search(
        index_documents(docs), table(spark, [(1, "b"), (2, "a")], ITEMS_SCHEMA)
    )
    assert to_multiset(actual.drop("score")) == to_multiset(
        [(1, 1, 5), (1, 2, 139_999)]
    )


def test_prunes_strata_with_low_score_upper_bound(spark, monkeypatch):
    docs = [(doc_id, "needle" + " hay" * (doc_id // 10)) for doc_id in range(1000)]
    index = index_documents(table(spark, docs, partitions=1)).filter("term != 'hay'")
    (batch,) = (
        index.withColumn("term_no", F.expr("bigint(term != '')"))
        .toArrow()
        .combine_chunks()
        .to_batches()
    )
    call_sizes = []
    original_sums = lexical_search._sums
    top_k = TopKCandidates(np.ones(1, np.int64), 5)
    monkeypatch.setattr(
        lexical_search,
        "_sums",
        lambda cell, *args: call_sizes.append(len(cell)) or original_sums(cell, *args),
    )
    lexical_search._StratifiedPostings(batch, np.array([0, 1000]), 20).visit(
        np.array([0]), np.array([1]), top_k
    )
    _, *postings_read = call_sizes
    assert top_k.entries()[2].tolist() == [0, 1, 2, 3, 4] and sum(postings_read) < 150
