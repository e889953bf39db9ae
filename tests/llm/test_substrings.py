import hashlib
import random

import pytest
from pyspark.sql import functions as F

from musterbook.llm import substrings
from musterbook.llm.common import exchange
from musterbook.llm.jobs import substring_dedup
from musterbook.llm.substrings import (
    compact_paths,
    find_junctions,
    remove_repeated_passages,
)
from tests.llm.support import (
    edited,
    generate_text,
    read_stored_rows,
    table,
    split_words,
)
from tests.support import to_multiset


def brute_force(rows, window):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        cleaned_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        )
        cleaned[doc_id] = (
            doc_id,
            cleaned_text,
            len(words),
            len(duplicate_positions),
            duplicate_positions,
        )
    return cleaned


def removed_positions(row):
    return {position for start, end in row.removed for position in range(start, end)}


def generate_branching_texts():
    """Generate texts from a three-word vocabulary, so that nearly every graph node branches."""
    rng = random.Random(1)
    return [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(-20, 40)
    ]


def test_job_matches_brute_force(spark, medium_data):
    cleaned = brute_force(
        read_stored_rows(medium_data, "documents", "doc_id", "text"), 20
    ).values()
    expected = [
        (row[0], row[2], row[3], hashlib.sha256(row[1].encode()).hexdigest())
        for row in cleaned
    ]
    assert to_multiset(substring_dedup(spark, medium_data)) == to_multiset(expected)


@pytest.mark.parametrize(
    ("window", "partitions", "fan_out"), [(2, 1, 1024), (7, 5, 1024), (4, 5, 2)]
)
def test_highly_branching_graph_matches_brute_force(
    spark, monkeypatch, window, partitions, fan_out
):
    monkeypatch.setattr("musterbook.llm.common.exchange.FAN_OUT", fan_out)
    rows = generate_branching_texts()
    actual = remove_repeated_passages(
        table(spark, rows, partitions=partitions), window
    ).collect()
    assert {
        row.doc_id: (*row[:4], removed_positions(row)) for row in actual
    } == brute_force(rows, window)


def test_edge_cases_and_widely_duplicated_passage_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_WORDS_PER_LANE", 100)
    passage = generate_text(1, 70)
    exact_window_text = generate_text(2, 20)
    short_text = generate_text(3, 19)
    texts = [
        None,
        "",
        " \n",
        exact_window_text,
        exact_window_text.replace(" ", "\t\r\n"),
        exact_window_text.upper(),
        short_text,
        short_text,
        "la " * 50,
    ]
    texts += [
        f"{generate_text(4, 150_000)} {passage}",
        *(f"{generate_text(seed, 5)} {edited(passage, seed)}" for seed in range(40)),
    ]
    rows = list(enumerate(texts))
    cleaned = brute_force(rows, 20)
    expected = [cleaned[doc_id][:4] for doc_id in [*cleaned, 3, 20]] + [
        (None, exact_window_text, 20, 0)
    ]
    docs_df = table(spark, [*rows, rows[3], rows[20], (None, exact_window_text)])
    docs_df = docs_df.withColumns(dict.fromkeys(["at", "quotes"], F.lit(1)))
    assert to_multiset(
        remove_repeated_passages(docs_df).drop("removed")
    ) == to_multiset(expected)


def test_long_repeat_is_compacted_into_one_path(spark):
    passage = generate_text(1, 500)
    docs_df = table(spark, [(1, f"a {passage} b"), (2, f"c d e {passage} f")])
    assert compact_paths(find_junctions(docs_df, 20), 20).collect() == [
        (2, 3, 500, 1, 1)
    ]


def test_cycle_is_compacted_into_one_path(spark):
    assert compact_paths(
        find_junctions(table(spark, [(1, "la di " * 500)]), 20), 20
    ).collect() == [(1, 2, 998, 1, 0)]


def test_hash_collisions_do_not_cause_false_removals(spark, monkeypatch):
    monkeypatch.setattr(exchange, "KEY_BITS", 6)
    monkeypatch.setattr(substrings, "EDGE_BITS", 2)
    rows = generate_branching_texts()
    expected = brute_force(rows, 7)
    actual = remove_repeated_passages(table(spark, rows), 7).collect()
    assert any(row.removed for row in actual)
    assert all(removed_positions(row) <= expected[row.doc_id][4] for row in actual)
