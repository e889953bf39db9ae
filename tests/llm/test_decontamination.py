import numpy as np
from pyspark.sql import functions as F

from musterbook.llm.decontamination import (
    align_passages,
    describe_items,
    drop_contaminated,
    flag_contaminated,
    smith_waterman,
)
from musterbook.llm.jobs import benchmark_contamination
from tests.llm.support import edited, generate_text, read_stored_rows, table
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_score(item, passage):
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def pad_passage(passage, seed=0):
    return f"{generate_text(100 + seed, 50)} {passage} {generate_text(200 + seed, 50)}"


def test_smith_waterman_matches_brute_force():
    rng = np.random.default_rng(1)
    item = rng.integers(0, 5, 15)
    passages = rng.integers(-1, 5, (200, 40))
    for passage, score, start, end in zip(passages, *smith_waterman(item, passages)):
        assert (
            score
            == brute_force_score(item, passage)
            == brute_force_score(item, passage[start:end])
        )
        assert (
            brute_force_score(item, passage[start + 1 : end])
            < score
            > brute_force_score(item, passage[start : end - 1])
        )


def test_flags_only_exact_and_edited_copies(spark):
    question = generate_text(1, 40)
    essay = generate_text(2, 120)
    words = question.split()
    texts = {
        1: pad_passage(question),
        2: pad_passage(",\n".join(words).upper()),
        3: pad_passage(edited(question, 3, 9)),
        4: pad_passage(
            " ".join([*words[:10], "quite", "so", *words[10:22], *words[25:]])
        ),
        5: pad_passage(" ".join(essay.split()[50:65])),
        6: pad_passage(" ".join(words[:6])),
        7: pad_passage(" ".join(reversed(words))),
        8: generate_text(9, 500),
    }
    benchmark = table(spark, [(10, question), (20, essay)], ITEMS_SCHEMA)
    flagged = flag_contaminated(table(spark, texts.items()), benchmark)
    rows = {row.doc_id: row for row in flagged.collect()}
    leaks = {doc_id: row.item_id for doc_id, row in rows.items() if row.contaminated}
    assert leaks == {1: 10, 2: 10, 3: 10, 4: 10, 5: 20}
    assert rows[1][-3:] == rows[2][-3:] == (1.0, 50, 90)
    assert all(
        rows[doc_id].similarity == brute_force_score(words, texts[doc_id].split()) / 80
        for doc_id in (3, 4)
    )
    assert len(rows) == len(texts)


def test_seeds_exclude_common_phrases_but_not_widely_leaked_items(spark):
    item = f"one of the {generate_text(1, 30)}"
    texts = [
        pad_passage(edited(item, 1, 4) if seed < 30 else "one of the " * 5, seed)
        for seed in range(90)
    ]
    aligned = align_passages(
        table(spark, enumerate(texts)), table(spark, [(1, item)], ITEMS_SCHEMA)
    )
    assert to_multiset(aligned.select("doc_id", "leaked")) == to_multiset(
        (doc_id, True) for doc_id in range(30)
    )


def test_matches_short_items_by_rarity_and_unsegmented_text_by_character(spark):
    # The questions are synthetic test data.
    question = "Which river flows past the old Vrendholm?"
    problem = "小明有五个苹果，他吃了两个，又买了七个，请问现在他一共还剩下多少个苹果？"
    benchmark = table(
        spark,
        enumerate([question, problem, "one of the", "words that nobody wrote", "ka"]),
        ITEMS_SCHEMA,
    )
    texts = [
        pad_passage(question.upper()),
        f"今天的作业如下{problem}请认真完成",
        problem.replace("七", "九"),
    ]
    texts += [
        pad_passage(question.replace("river", "road")),
        "小明有五个朋友",
        *[pad_passage("one of the " * 9)] * 20,
    ]
    docs = table(spark, enumerate(texts))
    leaks = (
        flag_contaminated(docs, benchmark)
        .filter("contaminated")
        .select("doc_id", "item_id", "leak_start")
    )
    assert to_multiset(leaks) == to_multiset([(0, 0, 50), (1, 1, 7), (2, 1, 0)])
    statuses = ["searched", "searched", "too_common", "absent", "too_common"]
    assert to_multiset(describe_items(docs, benchmark).drop("seeds")) == to_multiset(
        enumerate(statuses)
    )


def test_seeded_alignment_reaches_90_percent_recall_in_two_scans(spark):
    items = [generate_text(seed, 15 + seed) for seed in range(20)]
    copies = [
        edited(item, tenths, len(item.split()) * tenths // 10)
        for item in items
        for tenths in range(5)
    ]
    texts = [pad_passage(copy, seed) for seed, copy in enumerate(copies)]
    expected = set()
    for item_id, item in enumerate(map(str.split, items)):
        min_score = 2 * max(min(len(item) / 2, 13), 8)
        expected |= {
            (doc_id, item_id)
            for doc_id, text in enumerate(texts)
            if brute_force_score(item, text.split()) >= min_score
        }
    rows_read = spark.sparkContext.accumulator(0)
    docs = table(spark, enumerate(texts))
    docs = docs.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        docs.schema,
    )
    aligned = align_passages(docs, table(spark, enumerate(items), ITEMS_SCHEMA))
    actual = set(to_multiset(aligned.filter("leaked").select("doc_id", "item_id")))
    assert actual <= expected and len(actual) >= 0.9 * len(expected) > 60
    assert rows_read.value == 2 * len(texts)


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(1, 20)
    benchmark = table(
        spark,
        [(7, item), (3, item), (3, item), (4, None), (5, ""), (None, "ka lo mi ren")],
        ITEMS_SCHEMA,
    )
    clean = [
        (1, None),
        (2, ""),
        (None, "ka lo mi ren"),
        (4, "shares an id"),
        (4, "shares an id"),
    ]
    contaminated = [
        (None, item),
        (4, item),
        (4, item),
        (5, f"{generate_text(2, 400_000)} {item}"),
    ]
    docs = table(spark, clean + contaminated).withColumns(
        dict.fromkeys(["key", "similarity"], F.lit("own"))
    )
    assert to_multiset(drop_contaminated(docs, benchmark)) == to_multiset(
        (*row, "own", "own") for row in clean
    )
    flagged = (
        flag_contaminated(docs, benchmark)
        .filter("contaminated")
        .select("doc_id", "item_id", "similarity")
    )
    assert to_multiset(flagged) == to_multiset(
        (doc_id, 3, 1.0) for doc_id, _ in contaminated
    )
    assert drop_contaminated(docs, table(spark, [], ITEMS_SCHEMA)).count() == len(
        clean + contaminated
    )


def test_job_flags_only_documents_containing_a_benchmark_item(spark, medium_data):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [
        normalize(text)
        for (text,) in read_stored_rows(medium_data, "benchmark", "text")
    ]
    halves = [
        half
        for item in items
        for half in (item[: len(item) // 2], item[len(item) // 2 :])
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_stored_rows(medium_data, "documents", "doc_id", "text")
    }
    expected = {
        doc_id: any(half in text for half in halves) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, medium_data).collect()
    } == expected
