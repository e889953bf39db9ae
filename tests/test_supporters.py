"""Tests for the supporter directory, checked against a brute-force comparison of all names."""

import random
from datetime import date

from pyspark.sql import functions as F

from musterbook.operators.spellings import best_within_one_edit
from musterbook.plans.network.supporters import supporter_directory, with_supporter_name
from tests.support import (
    to_multiset,
    edit_distance,
    make_export,
    make_roster_export,
    count_shuffled_rows,
)


def is_near_match(left, right):
    transpositions = (
        left[:i] + left[i + 1] + left[i] + left[i + 2 :] for i in range(len(left) - 1)
    )
    return edit_distance(left, right) <= 1 or right in transpositions


def test_best_within_one_edit_matches_brute_force(spark):
    rng = random.Random(4)
    rows = [
        ("".join(rng.choices("ab é🏔", k=rng.randrange(7))), rank) for rank in range(400)
    ]
    df = spark.createDataFrame([*rows, (None, -1)], "typed string, rank int")
    expected = {
        text: min(rank for candidate, rank in rows if is_near_match(text, candidate))
        for text, _ in rows
    }
    assert to_multiset(
        best_within_one_edit(df, F.col("typed"), F.col("rank"))
    ) == to_multiset(expected.items())


def test_names_resolve_transitively_without_typos_merging_distinct_supporters(spark):
    chain = [("Ana " + "a" * length, length) for length in range(1, 12)]
    canonical_names = {
        ("Jon Olk", 9): "Jon Olk",
        ("Jan Olk", 1): "Jon Olk",
        ("Jan Elk", 8): "Jan Elk",
    }
    canonical_names |= {
        ("Mira", 2): "Mira",
        ("Mria", 2): "Mira",
        ("Bo", 1): "BO",
        ("BO", 1): "BO",
        ("Zed", 1): "Zed",
    }
    names_df = spark.createDataFrame(
        [*chain, *canonical_names], "full_name string, mentions long"
    )
    expected = [(*row, chain[-1][0]) for row in chain] + [
        (*row, name) for row, name in canonical_names.items()
    ]
    assert to_multiset(with_supporter_name(names_df)) == to_multiset(expected)


def test_directory_counts_supporters_not_on_roster(spark, make_data, tmp_path):
    newsletter_rows = [
        ("Ivy Tarn, Ana, Uli", "3/1/2025"),
        ("Ivy Tarn, Anna", "TBD"),
        ("ivy tran, ???", "5/2/2025"),
        ("Oz", None),
    ]
    data_dir = make_data(
        roster_current=make_roster_export("Ana"),
        newsletters=make_export("athlete_s start_end_date", *newsletter_rows),
    )
    march, may = date(2025, 3, 1), date(2025, 5, 2)
    ivy = ("Ivy Tarn", 2, 3, march, may)
    singletons = [
        ("Uli", 1, 1, march, march),
        ("Anna", 1, 1, None, None),
        ("Oz", 1, 1, None, None),
    ]
    spellings = [
        ("Ivy Tarn", 2, *ivy),
        ("Ivy Tran", 1, *ivy),
        *((person[0], 1, *person) for person in singletons),
    ]
    assert to_multiset(
        supporter_directory(spark, data_dir, str(tmp_path))
    ) == to_multiset(spellings)
    assert to_multiset(spark.read.parquet(f"{tmp_path}/supporters")) == to_multiset(
        [ivy, *singletons]
    )


def test_matches_all_single_edits_of_long_name_without_shuffling_patterns(spark):
    name = "annelie o'brel-munt"
    variants = {name}
    for i in range(len(name) + 1):
        prefix, char, next_char, suffix = (
            name[:i],
            name[i : i + 1],
            name[i + 1 : i + 2],
            name[i + 2 :],
        )
        variants |= {
            prefix + edit + suffix
            for edit in (
                "x" + char + next_char,
                "x" + next_char,
                next_char,
                next_char + char,
            )
        }
    rows = list(
        zip(
            random.Random(5).sample(sorted(variants), len(variants)),
            range(len(variants)),
        )
    )
    matches_df = best_within_one_edit(
        spark.createDataFrame(rows, "typed string, rank int"),
        F.col("typed"),
        F.col("rank"),
    )
    assert max(count_shuffled_rows(matches_df)) < len(name) * len(rows)
    assert to_multiset(matches_df) == to_multiset(
        (text, min(rank for candidate, rank in rows if is_near_match(text, candidate)))
        for text in variants
    )
