import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from musterbook.llm.jobs import simhash_near_dedup
from musterbook.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    grid_axes,
    segment_counts,
    simhash_components,
)
from tests.llm.support import (
    edited,
    find_connected_components,
    generate_text,
    read_stored_rows,
    table,
    split_words,
)
from tests.support import to_multiset


def brute_force_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(fingerprints):
    edges = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 4
    ]
    return find_connected_components(fingerprints, edges)


def signed(bits):
    return bits - (bits >> 63 << 64)


def test_job_matches_brute_force(spark, small_data):
    rows = read_stored_rows(small_data, "documents", "doc_id", "text")
    fingerprints = {doc_id: brute_force_fingerprint(text) for doc_id, text in rows}
    component_ids = brute_force_components(fingerprints)
    assert len(set(component_ids.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{bits:016x}", component_ids[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert to_multiset(simhash_near_dedup(spark, small_data)) == to_multiset(expected)


def test_edge_case_texts_and_rows_match_brute_force(spark):
    base_text = generate_text(1, 900)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "oNE",
        "É b",
        "é b",
        "a b c d e",
        "a\x1cb\vc",
        generate_text(2, 110_000),
    ]
    rows = list(enumerate([*texts, *(edited(base_text, seed) for seed in range(12))]))
    fingerprints = {doc_id: brute_force_fingerprint(text) for doc_id, text in rows}
    component_ids = brute_force_components(fingerprints)
    expected = [
        (doc_id, signed(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id in [*fingerprints, 4]
    ]
    expected += [
        (None, signed(fingerprints[3]), 3),
        (None, signed(brute_force_fingerprint("alone")), None),
    ]
    docs_df = table(spark, [*rows, rows[4], (None, "one"), (None, "alone")]).withColumn(
        "fingerprint", F.lit("other")
    )
    assert to_multiset(simhash_components(docs_df)) == to_multiset(expected)


@pytest.mark.parametrize("grids_at_once", [8, 16])
def test_dense_cells_and_chains_preserve_connectivity(
    spark, monkeypatch, grids_at_once
):
    monkeypatch.setattr("musterbook.llm.simhash.GRIDS_AT_ONCE", grids_at_once)
    rng = random.Random(3)

    def flip_random_bits(bits, count):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(150):
        chain.append(flip_random_bits(chain[-1], rng.choice([3, 4, 4, 5])))
    equal_counts = [
        sum(rng.choice([1, 2]) << offset for offset in range(0, 16, 2))
        for _ in range(30)
    ]
    fingerprints = {
        signed(bits): bits
        for bits in [
            *chain,
            *equal_counts,
            *(flip_random_bits(centre, 3) for _ in range(200)),
        ]
    }
    fingerprints_df = table(
        spark, [(bits,) for bits in fingerprints], "fingerprint bigint"
    )
    assert find_connected_components(
        fingerprints,
        link_similar_fingerprints(fingerprints_df, 4, tile_size=16).collect(),
    ) == brute_force_components(fingerprints)


def test_manhattan_distance_of_counts_is_lower_bound_on_hamming_distance(spark):
    rng = random.Random(4)
    bits_df = table(
        spark, [(signed(rng.getrandbits(64)),) for _ in range(30)], "bits bigint"
    )
    rows = [
        [value % 2**64 for value in row]
        for row in bits_df.select("*", segment_counts(F.col("bits"))).collect()
    ]
    for (left, left_counts), (right, right_counts) in combinations(rows, 2):
        manhattan = sum(
            abs((left >> offset & 3).bit_count() - (right >> offset & 3).bit_count())
            for offset in range(0, 64, 2)
        )
        assert (
            (left_counts ^ right_counts).bit_count()
            == manhattan
            <= (left ^ right).bit_count()
        )


@pytest.mark.parametrize("points", [10, 10**8, 10**10])
def test_any_four_bits_are_masked_out_by_at_least_one_grid(points):
    rng = random.Random(5)
    grids = grid_axes(points, 4).tolist()
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(axes & flipped_bits == 0 for axes in grids)


def test_dedup_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (2, "a b", "x"),
        (1, "A  b", "y"),
        (1, "A  b", "y"),
        (3, generate_text(1, 30), None),
        (None, "c", "z"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id bigint, text string, component_id string")
    )
    assert to_multiset(deduplicated_df) == to_multiset([rows[1], rows[3]])
