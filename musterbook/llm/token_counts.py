"""Exact token counts as a histogram of document lengths.

Each text is tokenized once, and the corpus is aggregated to one row per length. Cumulative sums in descending length
order then give totals, quantiles and the tokens retained under any context limit, without rescanning the texts.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.errors import SettingError
from musterbook.llm.common.frames import stage_step
from musterbook.operators.windows import SLICE, group_total, running_sum, sliced_window

# Pre-tokenization pattern that GPT-2-style byte-level BPE tokenizers apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LENGTHS_PER_SLICE = 256

# Matches a long whitespace run, minus its last character unless it ends the text. This is one SPLIT_PATTERN piece.
_LONG_WHITESPACE_RUN = re.compile(r"([^\S\x1c-\x1f]{1000,}(?=[^\S\x1c-\x1f]|\Z))")
_ALWAYS_SAFE_CHARS = 100_000


def count_tokens(
    docs: DataFrame, tokenizer: str, folder: str | None = None
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``. Null and empty texts have zero tokens.

    ``tokenizer`` is a ``.tiktoken``, tokenizers ``.json`` or SentencePiece ``.model`` file in ``folder``, which
    defaults to ``TOKENIZER_DIR``. Only the driver needs the file. No special tokens are added, and any that appear
    in the input are encoded as ordinary text.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ".")) / tokenizer
    loaders = {
        ".tiktoken": _load_tiktoken_counter,
        ".json": _load_tokenizers_counter,
        ".model": _load_sentencepiece_counter,
    }
    if path.suffix not in loaders:
        raise SettingError(f"{path} is none of {', '.join(loaders)}")
    load_counter = loaders[path.suffix]
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @F.arrow_udf("bigint")
    def encoded_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load_counter(tokenizer_broadcast.value)
        for texts in batches:
            yield pa.array((count(text.as_py() or "") for text in texts), pa.int64())

    return docs.withColumn("n_tokens", encoded_length(F.col("text").cast("string")))


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``. Duplicate rows are counted, and a null length is treated as 0.

    ``documents`` counts documents of exactly this length. ``documents_at_least`` and ``tokens_at_least`` count those
    of this length or longer and their tokens. ``share_at_most`` is the cumulative fraction of documents, and
    ``truncated_tokens`` is the number of tokens retained with this length as the context limit. ``total_documents``
    and ``total_tokens`` are the same on every row.
    """
    lengths = token_counts.groupBy(F.zeroifnull("n_tokens").alias("n_tokens")).agg(
        F.count("*").alias("documents")
    )
    lengths = stage_step(lengths, "lengths").withColumn(
        "_descending", -F.col("n_tokens")
    )
    doc_count = F.col("documents")
    token_count = F.col("documents") * F.col("n_tokens")
    cumulative_counts = sliced_window(
        lengths.withColumn(SLICE, F.floor(F.col("_descending") / _LENGTHS_PER_SLICE)),
        [],
        ["_descending"],
        documents_at_least=running_sum(doc_count),
        tokens_at_least=running_sum(token_count),
        total_documents=group_total(doc_count),
        total_tokens=group_total(token_count),
    )
    return cumulative_counts.selectExpr(
        "n_tokens",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        "(total_documents - documents_at_least + documents) / total_documents AS share_at_most",
        "total_tokens - tokens_at_least + n_tokens * documents_at_least AS truncated_tokens",
        "total_documents",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` that covers that fraction of documents."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit([float(p) for p in probabilities]))
    )
    return (
        exploded.filter("share_at_most >= share")
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents (``documents_cut``) and retained tokens (``tokens_kept``) per ``context_limit``."""
    exploded = histogram.withColumn("context_limit", F.explode(F.lit(list(limits))))
    over_limit_totals = exploded.groupBy("context_limit", "total_tokens").agg(
        F.expr(
            "max(if(n_tokens > context_limit, documents_at_least, 0)) AS documents_cut"
        ),
        F.expr("max(if(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"),
    )
    tokens_kept_expr = (
        "total_tokens - their_tokens + context_limit * documents_cut AS tokens_kept"
    )
    return over_limit_totals.selectExpr(
        "context_limit", "documents_cut", tokens_kept_expr
    )


def _load_tiktoken_counter(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count(text: str) -> int:
        """Count tokens, encoding long whitespace runs separately: the regex lookahead overflows on a million spaces."""
        parts = (
            _LONG_WHITESPACE_RUN.split(text)
            if len(text) > _ALWAYS_SAFE_CHARS
            else [text]
        )
        n_whitespace_tokens = sum(
            len(encoding._encode_single_piece(piece)) for piece in parts[1::2]
        )
        return n_whitespace_tokens + sum(
            len(encoding.encode_ordinary(part)) for part in parts[::2]
        )

    return count


def _load_tokenizers_counter(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
