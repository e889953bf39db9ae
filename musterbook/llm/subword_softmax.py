"""A linear softmax classifier on averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is represented as a bag of character n-grams. The n-gram embeddings are summed per word and averaged over
the text, and the softmax maps the result to a probability. A misspelling not seen in training still shares most of
its n-grams, and therefore most of its embedding, with the intended word.

Every n-gram in the sample has an embedding, trained jointly with the softmax. Weight decay penalizes both its norm
and its squared norm (elastic net: Zou and Hastie, 2005). The first term keeps uninformative n-grams at zero; the
second spreads a word's weight across its n-grams. The regularization strength is tuned on a validation split.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from musterbook.errors import ConvergenceError
from musterbook.llm.common.arrays import (
    rebatch_by_size,
    code_points,
    lengths_to_offsets,
    tokenize_words,
    concat_ranges,
    window_hashes,
)

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22

# Smoothing term added to each text's word count, so that a single n-gram cannot dominate the score of a short text.
NEUTRAL_WORDS = 50

# Every Nth text is held out to tune weight decay, which is reduced while validation loss improves by this fraction.
VALIDATION_STEP, LEAST_GAIN = 5, 0.1

# Training has converged when no gradient norm exceeds this fraction of the weight decay.
TOLERANCE = 0.05

# Each n-gram's scale includes one pseudo-document with this frequency, to limit overfitting to rare n-grams.
_PRIOR_SHARE = 0.02

_L2_PENALTY = 1.0
_ACTIVATION_BATCH_SIZE = 1000
_CHUNK_BYTES = 2_000_000
_WORDS_AT_ONCE = 50_000
_ENTRIES_AT_ONCE = 1_000_000


class SubwordModel(NamedTuple):
    """Nonzero n-gram embeddings (``vectors``), their hash ``buckets``, and the softmax layer for labels 0 and 1."""

    buckets: np.ndarray
    vectors: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text.

        Averaging commutes with the linear layer, so each embedding is first reduced to its logit contribution.
        """
        bucket_logits = np.zeros(2**BUCKET_BITS, np.float32)
        bucket_logits[self.buckets] = self.vectors @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        margins = [np.empty(0)]
        for batch in rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
        ):
            words = tokenize_words(batch["text"])
            word_logits = np.zeros(len(words.vocabulary))
            for word_ids, buckets in hash_subwords(words.vocabulary):
                word_logits += np.bincount(
                    word_ids, bucket_logits[buckets], len(word_logits)
                )
            lengths = np.bincount(words.text, minlength=batch.num_rows) + NEUTRAL_WORDS
            margins.append(
                np.bincount(words.text, word_logits[words.code], batch.num_rows)
                / lengths
            )
        return _sigmoid(np.concatenate(margins) + self.bias[1] - self.bias[0])


def hash_subwords(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and hash buckets of all n-grams, per length. Words get boundary markers: ``<word>``."""
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    starts = lengths_to_offsets(lengths)[:-1]
    chars = code_points("<" + "><".join(vocabulary.to_pylist()) + ">")
    for ngram_length in NGRAM_LENGTHS:
        counts = np.maximum(lengths - ngram_length + 1, 0)
        hashes = window_hashes(chars, ngram_length)[concat_ranges(starts, counts)]
        yield np.repeat(np.arange(len(lengths)), counts), (
            hashes >> np.uint64(64 - BUCKET_BITS)
        ).view(np.int64)


def fit_softmax(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    dimensions: int,
    most_steps: int,
    seed: int,
) -> SubwordModel:
    """Fit a model by minimizing cross-entropy weighted by ``sample_weight``. Both labels must be present.

    Weight decay starts from the value that keeps all embeddings at zero and is reduced while validation loss improves.
    The model is then refit on all texts. Raises ``ConvergenceError`` if a fit does not converge within ``most_steps``.
    """
    rng = np.random.default_rng(seed)
    val_mask = np.zeros(len(labels))
    val_mask[
        np.lexsort((rng.random(len(labels)), labels))[
            VALIDATION_STEP - 1 : -1 : VALIDATION_STEP
        ]
    ] = 1
    solver = ProximalGradientSolver(
        Bags.of(texts),
        labels,
        sample_weight,
        rng.normal(0, dimensions**-0.5, dimensions),
        most_steps,
    )
    decay = solver.steepest_slope(sample_weight) / 4
    best_loss = np.inf
    while decay:
        solver.settle(sample_weight * (1 - val_mask), decay)
        val_loss = solver.loss(sample_weight * val_mask) if val_mask.any() else 0
        if (
            val_loss >= (1 - LEAST_GAIN) * best_loss
            or val_loss * val_mask.sum() < LEAST_GAIN
        ):
            solver.settle(sample_weight, decay if val_loss < best_loss else 4 * decay)
            break
        decay, best_loss = decay / 4, val_loss
    return solver.model()


class Bags(NamedTuple):
    """Bag-of-subwords features, stored as two sparse matrices in coordinate (COO) format.

    ``(text, word, share)`` holds smoothed term frequencies, and ``(holder, ngram)`` maps words to their n-grams.
    """

    text: np.ndarray
    word: np.ndarray
    share: np.ndarray
    holder: np.ndarray
    ngram: np.ndarray
    buckets: np.ndarray
    texts: int
    words: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Build the matrices, processing texts and then words in chunks because memory is shared with the driver."""
        freq_chunks, word_chunks, row_offset = [], [], 0
        for batch in rebatch_by_size(
            [pa.record_batch({"text": texts})], "text", _CHUNK_BYTES
        ):
            words = tokenize_words(batch["text"])
            pair_keys, counts = np.unique(
                words.text << 32 | words.code, return_counts=True
            )
            text_ids, word_codes = np.divmod(pair_keys, 2**32)
            freq_chunks.append(
                (
                    np.int32(row_offset + text_ids),
                    np.float32(
                        counts / (np.bincount(words.text)[text_ids] + NEUTRAL_WORDS)
                    ),
                )
            )
            word_chunks.append(
                pa.DictionaryArray.from_arrays(np.int32(word_codes), words.vocabulary)
            )
            row_offset += batch.num_rows
        (text_ids, term_freqs), encoded_words = (
            map(np.concatenate, zip(*freq_chunks)),
            pa.chunked_array(word_chunks).combine_chunks(),
        )
        vocabulary = encoded_words.dictionary
        step = _WORDS_AT_ONCE
        ngram_chunks = (
            (start, chunk)
            for start in range(0, len(vocabulary) + 1, step)
            for chunk in hash_subwords(vocabulary[start:][:step])
        )
        word_ids, buckets = map(
            np.concatenate,
            zip(
                *(
                    (np.int32(start + idx), np.int32(hashes))
                    for start, (idx, hashes) in ngram_chunks
                )
            ),
        )
        is_used = np.zeros(2**BUCKET_BITS, bool)
        is_used[buckets] = True
        ngram_ids = (np.cumsum(is_used, dtype=np.int32) - 1)[buckets]
        coo_arrays = (
            text_ids,
            encoded_words.indices.to_numpy(),
            term_freqs,
            word_ids,
            ngram_ids,
        )
        return cls(*coo_arrays, np.flatnonzero(is_used), len(texts), len(vocabulary))

    def averages(self, ngram_values: np.ndarray) -> np.ndarray:
        """Sum the n-gram values per word, then average over the words of each text."""
        word_values = _sparse_matvec(ngram_values, self.ngram, self.holder, self.words)
        return _sparse_matvec(word_values, self.word, self.text, self.texts, self.share)

    def blame(self, text_values: np.ndarray, power: int = 1) -> np.ndarray:
        """Apply the transpose of ``averages``: sum the text values per n-gram, weighted by term frequency."""
        word_values = _sparse_matvec(
            text_values, self.text, self.word, self.words, self.share**power
        )
        return _sparse_matvec(word_values, self.holder, self.ngram, len(self.buckets))

    def only(self, ngram_mask: np.ndarray) -> "Bags":
        """Filter the matrices to the selected n-grams and the words that contain them."""
        entry_mask = ngram_mask[self.ngram]
        word_mask = np.bincount(self.holder[entry_mask], minlength=self.words) > 0
        freq_mask = word_mask[self.word]
        word_ids = np.cumsum(word_mask) - 1
        ngram_ids = np.cumsum(ngram_mask) - 1
        coo_arrays = (
            self.text[freq_mask],
            word_ids[self.word[freq_mask]],
            self.share[freq_mask],
            word_ids[self.holder[entry_mask]],
        )
        return Bags(
            *coo_arrays,
            ngram_ids[self.ngram[entry_mask]],
            self.buckets[ngram_mask],
            self.texts,
            int(word_mask.sum()),
        )


class ProximalGradientSolver:
    """Accelerated proximal gradient descent (Beck and Teboulle, 2009) over embeddings, weights and bias jointly.

    Only the difference between the two softmax columns matters, so one ``direction`` vector represents both. N-gram
    frequencies are centered and scaled. A zero embedding stays at zero unless its gradient norm exceeds the weight
    decay, so steps update only an active set, and a pass over all n-grams then finds more to activate.
    """

    def __init__(
        self,
        bags: Bags,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        direction: np.ndarray,
        most_steps: int,
    ):
        weights = sample_weight / sample_weight.sum()
        self._bags = bags
        self._labels = labels
        self._most_steps = most_steps
        self._mean = bags.blame(weights)
        self._spread = np.sqrt(
            bags.blame(weights, power=2) + _PRIOR_SHARE**2 / len(labels)
        )
        self._is_awake = np.zeros(len(bags.buckets), bool)
        bias = np.log(weights @ labels / (weights @ ~labels))
        self.point = np.concatenate([[bias], direction / np.linalg.norm(direction)])
        self._dimensions, self._rate = len(direction), 1.0
        self.wake(np.empty(0, int))

    def parts(self, params: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Unpack a flat parameter array into the bias and views of the direction and active embeddings."""
        matrix = params[1:].reshape(-1, self._dimensions)
        return params[0], matrix[0], matrix[1:]

    def wake(self, ngram_ids: np.ndarray) -> None:
        """Add the given n-grams to the active set and remove any others whose embeddings are zero."""
        bias, direction, vectors = self.parts(self.point)
        nonzero_ids = np.flatnonzero(self._is_awake)[vectors.any(axis=1)]
        self._is_awake[:] = False
        self._is_awake[nonzero_ids] = self._is_awake[ngram_ids] = True
        self._awake = np.flatnonzero(self._is_awake)
        active_vectors = np.zeros((len(self._awake), self._dimensions))
        active_vectors[np.searchsorted(self._awake, nonzero_ids)] = vectors[
            vectors.any(axis=1)
        ]
        self.point = np.concatenate([[bias], direction, active_vectors.ravel()])
        self._awake_bags = self._bags.only(self._is_awake)

    def loss(
        self, sample_weight: np.ndarray, params: np.ndarray | None = None
    ) -> float:
        """Return the weighted mean cross-entropy."""
        margins = self._margins(self.point if params is None else params)
        return np.average(
            np.logaddexp(0, np.where(self._labels, -margins, margins)),
            weights=sample_weight,
        )

    def gradient(self, sample_weight: np.ndarray, params: np.ndarray) -> np.ndarray:
        """Return the gradient of ``loss`` at ``params``."""
        (_, direction, vectors), errors = self.parts(params), self._errors(
            sample_weight, params
        )
        ngram_grads = (
            self._awake_bags.blame(errors) - errors.sum() * self._mean[self._awake]
        ) / self._spread[self._awake]
        return np.concatenate(
            [
                [errors.sum()],
                ngram_grads @ vectors,
                np.outer(ngram_grads, direction).ravel(),
            ]
        )

    def steepest_slope(self, sample_weight: np.ndarray) -> float:
        """Return the smallest weight decay that keeps all inactive embeddings at zero."""
        return self._sleeping_slopes(sample_weight).max(initial=0).round(9)

    def settle(self, sample_weight: np.ndarray, decay: float) -> None:
        """Optimize until neither another step nor activating an embedding would reduce the regularized loss."""
        steps = iter(range(self._most_steps))
        while True:
            self._descend(sample_weight, decay, steps)
            grad_norms = self._sleeping_slopes(sample_weight)
            kkt_violators = np.flatnonzero(grad_norms > (1 + 2 * TOLERANCE) * decay)
            if not len(kkt_violators):
                return
            self.wake(
                kkt_violators[
                    np.argsort(-grad_norms[kkt_violators], kind="stable")[
                        : max(_ACTIVATION_BATCH_SIZE, len(self._awake))
                    ]
                ]
            )

    def model(self) -> SubwordModel:
        """Return the fitted model, with feature centering and scaling folded into the bias and embeddings."""
        bias, direction, vectors = self.parts(self.point)
        vectors = vectors / self._spread[self._awake, None]
        bias = bias - self._mean[self._awake] @ vectors @ direction
        is_nonzero = vectors.any(axis=1)
        buckets = self._awake_bags.buckets[is_nonzero]
        class_coefs = np.array([-0.5, 0.5])
        return SubwordModel(
            buckets,
            np.float32(vectors[is_nonzero]),
            np.outer(direction, class_coefs),
            bias * class_coefs,
        )

    def _margins(self, params: np.ndarray) -> np.ndarray:
        bias, direction, vectors = self.parts(params)
        ngram_logits = vectors @ direction / self._spread[self._awake]
        return (
            self._awake_bags.averages(ngram_logits)
            + bias
            - self._mean[self._awake] @ ngram_logits
        )

    def _errors(self, sample_weight: np.ndarray, params: np.ndarray) -> np.ndarray:
        return (
            (_sigmoid(self._margins(params)) - self._labels)
            * sample_weight
            / sample_weight.sum()
        )

    def _sleeping_slopes(self, sample_weight: np.ndarray) -> np.ndarray:
        errors = self._errors(sample_weight, self.point)
        abs_grads = (
            np.abs(self._bags.blame(errors) - errors.sum() * self._mean) / self._spread
        )
        return abs_grads * np.linalg.norm(self.parts(self.point)[1]) * ~self._is_awake

    def _descend(
        self, sample_weight: np.ndarray, decay: float, steps: Iterator[int]
    ) -> None:
        """Optimize the active set with backtracking line search.

        The step size grows while the loss decreases sufficiently. Momentum restarts when it opposes the descent step.
        """
        lookahead, momentum_steps = self.point, 0
        for _ in steps:
            loss = self.loss(sample_weight, lookahead)
            gradient = self.gradient(sample_weight, lookahead)
            update = (
                self._decayed(lookahead - self._rate * gradient, self._rate * decay)
                - lookahead
            )
            if (
                self.loss(sample_weight, lookahead + update)
                > loss + gradient @ update + update @ update / (2 * self._rate) + 1e-15
            ):
                self._rate /= 2
                continue
            velocity, self.point = lookahead + update - self.point, lookahead + update
            bias, direction, vectors = self.parts(update / self._rate)
            if (
                max(
                    abs(bias),
                    np.linalg.norm(np.vstack([direction, vectors]), axis=1).max(),
                )
                <= TOLERANCE * decay
            ):
                return
            momentum_steps = momentum_steps + 1 if update @ velocity > 0 else 0
            lookahead, self._rate = (
                self.point + momentum_steps / (momentum_steps + 3) * velocity,
                1.1 * self._rate,
            )
        raise ConvergenceError(
            f"the softmax has not settled after {self._most_steps} steps"
        )

    def _decayed(self, params: np.ndarray, threshold: float) -> np.ndarray:
        """Apply the proximal operator: shrink the embeddings and clip the norm of the softmax weights to 1.

        Without clipping, the model could avoid the embedding penalty by scaling up the weights.
        """
        bias, direction, vectors = self.parts(params)
        norms = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), threshold)
        vectors = vectors * (1 - threshold / norms) / (1 + _L2_PENALTY * threshold)
        return np.concatenate(
            [[bias], direction / max(np.linalg.norm(direction), 1), vectors.ravel()]
        )


def _sparse_matvec(
    vector: np.ndarray,
    col_idx: np.ndarray,
    row_idx: np.ndarray,
    n_rows: int,
    data: np.ndarray | None = None,
) -> np.ndarray:
    """Multiply a sparse COO matrix by a vector, in chunks."""
    sums = np.zeros(n_rows)
    for start in range(0, len(col_idx), _ENTRIES_AT_ONCE):
        chunk = slice(start, start + _ENTRIES_AT_ONCE)
        sums += np.bincount(
            row_idx[chunk],
            vector.take(col_idx[chunk]) * (1 if data is None else data[chunk]),
            n_rows,
        )
    return sums


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax probability from the difference between the logits."""
    return 0.5 + 0.5 * np.tanh(margin / 2)
