"""Vectorized helpers for the work inside tasks."""

import ctypes
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2^64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int, per_row: int = 64
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of ``column``, each row counting ``per_row`` more.

    A longer value stays whole.
    """
    held, room = [], size
    for batch in batches:
        ends = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + per_row
        )
        start = 0
        while start < batch.num_rows:
            stop = min(int(np.searchsorted(ends, ends[start] + room)), batch.num_rows)
            held.append(batch[start:stop])
            room -= ends[stop] - ends[start]
            start = stop
            if room <= 0:
                yield pa.concat_batches(held)
                held, room = [], size
    if held:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """One batch for each run of rows with an equal number in ``column``."""
    stretches = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(batch[column].to_numpy())), batch.num_rows]
        )
    )
    return (
        pa.concat_batches(list(run))
        for _, run in groupby(stretches, lambda rows: rows[column][0].as_py())
    )


def concat_bytes(values: pa.Array) -> bytes:
    """The bytes of non-null texts or binary values, end to end."""
    whole = pa.LargeListArray.from_arrays(
        [0, len(values)], values.cast(pa.large_binary())
    )
    return pc.binary_join(whole, pa.scalar(b"", pa.large_binary()))[0].as_py()


def release_memory() -> None:
    """Hand freed memory back at the end of a task. A Python worker lives on, and would keep its peak while idle."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of these starts and lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.empty(len(values), bool)
    opens[:1], opens[1:] = True, values[1:] != values[:-1]
    return opens


def flag_possible_duplicates(hashes: np.ndarray) -> np.ndarray:
    """True for every 64-bit hash that occurs more than once, and for the rare one whose low bits do.

    The high bits make way for the position, as sorting numbers is several times faster than sorting positions.
    """
    position_bits = len(hashes).bit_length()
    tagged = np.sort(hashes << position_bits | np.arange(len(hashes), dtype=np.uint64))
    follows = ~is_run_start(tagged >> position_bits)
    repeated = np.zeros(len(hashes), bool)
    repeated[tagged[follows | np.roll(follows, -1)] & 2**position_bits - 1] = True
    return repeated


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 32-bit or 64-bit numbers under which every bit depends on all others."""
    bits = 8 * values.itemsize
    for _ in range(2):
        values = values ^ (values >> bits // 2)
        values *= GOLDEN_RATIO_64 >> 64 - bits
    return values ^ (values >> bits // 2 - 3)


def window_hashes(symbols: np.ndarray, width: int, bits: int = 64) -> np.ndarray:
    """A hash of the ``width`` symbols from each position on; beyond the end they count as zero."""
    hashes = symbols.astype(f"uint{bits}")
    for step in range(1, width):
        hashes *= GOLDEN_RATIO_64 >> 64 - bits
        hashes[:-step] += symbols[step:]
    return mix_bits(hashes)


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def encode_padded_lines(
    lines: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters of the lines, each padded; whether a shingle starts at each; and how many each line has."""
    lengths = pc.utf8_length(lines).to_numpy()
    padding = "\n" * (width - 1)
    shingles = np.maximum(lengths - width + 1, 1)
    stretches = np.column_stack([shingles, lengths + len(padding) - shingles]).ravel()
    starts_shingle = np.repeat(np.tile([True, False], len(lines)), stretches)
    return (
        code_points(padding.join(lines.to_numpy(zero_copy_only=False)) + padding),
        starts_shingle,
        shingles,
    )


class TokenizedTexts(NamedTuple):
    """The words of several texts in reading order: each word's ``code`` in the ``vocabulary`` and its ``text``."""

    vocabulary: pa.Array
    code: np.ndarray
    text: np.ndarray


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Split at white space, lower-case, and drop all but letters, marks and digits. A null text has no words."""
    pieces = pc.utf8_split_whitespace(texts.fill_null(""))
    spelled = pieces.flatten().dictionary_encode()
    plain = pc.replace_substring_regex(
        pc.utf8_lower(spelled.dictionary), r"[^\pL\pM\pN]+", ""
    ).dictionary_encode()
    code = plain.indices.to_numpy()[spelled.indices.to_numpy()]
    is_word = (pc.binary_length(plain.dictionary).to_numpy() > 0)[code]
    return TokenizedTexts(
        plain.dictionary,
        code[is_word],
        pc.list_parent_indices(pieces).to_numpy()[is_word],
    )
