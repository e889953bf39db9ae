import math
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from musterbook.errors import SettingError
from musterbook.llm.jobs import token_length_histogram
from musterbook.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import generate_text, read_stored_rows, table
from tests.support import to_multiset

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Hello, wörld 😀",
    "<|endoftext|>",
    "it's\n\n  twice",
    "it's\n\n  twice",
    generate_text(1, 30_000),
]


@pytest.fixture(scope="module")
def byte_pairs():
    """Return a reference BPE token counter that uses the same vocabulary but is independent of tiktoken."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def brute_force_histogram(lengths):
    for length in set(lengths):
        tail_lengths = [other for other in lengths if other >= length]
        cumulative_fraction = sum(other <= length for other in lengths) / len(lengths)
        truncated_total = sum(min(other, length) for other in lengths)
        yield length, lengths.count(length), len(tail_lengths), sum(
            tail_lengths
        ), cumulative_fraction, truncated_total, len(lengths), sum(lengths)


def collect_token_counts(spark, texts, tokenizer):
    docs_df = table(spark, enumerate(texts), partitions=1).withColumn(
        "n_tokens", F.lit("old")
    )
    return [
        row.n_tokens
        for row in sorted(count_tokens(docs_df, tokenizer).drop("text").collect())
    ]


@pytest.mark.parametrize("tokenizer", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json"])
def test_edge_case_texts_are_counted_without_truncation(spark, byte_pairs, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " " * 1_100_000 + "b" + "\n" * 2001 + "c" + "\n" * 2001,
    ]
    assert collect_token_counts(spark, texts, tokenizer) == [
        byte_pairs(text) for text in texts
    ]


def test_supports_sentencepiece_models(spark):
    model = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    assert collect_token_counts(spark, EDGE_CASE_TEXTS, "piece_bpe_32k.model") == [
        len(model.encode(text or "")) for text in EDGE_CASE_TEXTS
    ]


def test_rejects_unknown_tokenizer_format(spark):
    with pytest.raises(SettingError):
        count_tokens(table(spark, []), "vocabulary.txt")


def test_histogram_quantiles_and_truncated_totals_match_brute_force(spark):
    rng = random.Random(1)
    lengths = [0, 0, *(int(rng.expovariate(1 / 400)) for _ in range(510))]
    rows = [(None,), *((length,) for length in lengths[1:])]
    histogram_df = length_histogram(table(spark, rows, "n_tokens bigint"))
    assert to_multiset(histogram_df) == to_multiset(brute_force_histogram(lengths))
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, lengths[7], 512, 10**6]
    expected_quantiles = [
        (probability, sorted(lengths)[max(math.ceil(probability * 512) - 1, 0)])
        for probability in probabilities
    ]
    assert to_multiset(length_quantiles(histogram_df, probabilities)) == to_multiset(
        expected_quantiles
    )
    expected_totals = [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    assert to_multiset(truncated_totals(histogram_df, limits)) == to_multiset(
        expected_totals
    )


def test_empty_histogram_has_no_quantiles_or_totals(spark):
    histogram_df = length_histogram(table(spark, [], "n_tokens bigint"))
    assert (
        length_quantiles(histogram_df, [0.5]).isEmpty()
        and truncated_totals(histogram_df, [8]).isEmpty()
    )


def test_job_matches_brute_force(spark, small_data, byte_pairs):
    lengths = [
        byte_pairs(text)
        for (text,) in read_stored_rows(small_data, "documents", "text")
    ]
    assert to_multiset(token_length_histogram(spark, small_data)) == to_multiset(
        brute_force_histogram(lengths)
    )
