"""A small convolutional text classifier (Kim, EMNLP 2014) in NumPy.

A word's embedding is the sum of four hashed embeddings: the whole word and its six-, five- and
four-letter prefixes. This limits the impact of hash collisions and generalises to unseen word forms.
Filters of several widths are convolved over the whole text, max-pooled and fed to a logistic output layer.

Max pooling propagates gradients to only a few positions, so a randomly initialised model would be very
slow to find a few toxic words among thousands. One embedding channel is therefore initialised with
a noisy-OR estimate of how well each bucket explains the positive labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from pitwall.llm.words import WHOLE_WORD, to_letter_codes, hash_word_prefixes

BUCKET_BITS = 20
HASHED_LENGTHS = (WHOLE_WORD, 6, 5, 4)
CHANNELS = 8
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

_MAX_FILTER_WIDTH = max(WIDTHS)
_PADDING_INDEX = 1 << BUCKET_BITS
_WORDS_PER_BATCH = 1 << 14
# All filters are stored zero-padded to the maximum width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * CHANNELS)
    < CHANNELS * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


def hash_words_to_buckets(text: bytes) -> np.ndarray:
    """Return one row of bucket indices per word, right-padded so that the widest filter can start at every word."""
    buckets = hash_word_prefixes(to_letter_codes(text), HASHED_LENGTHS) >> np.uint64(
        64 - BUCKET_BITS
    )
    padded = np.full(
        (len(buckets) + _MAX_FILTER_WIDTH, len(HASHED_LENGTHS)),
        _PADDING_INDEX,
        np.int32,
    )
    padded[: len(buckets)] = buckets
    return padded


@dataclass
class TextCnn:
    """Binary text CNN. The last ``embeddings`` row is padding and stays zero; the last ``output`` weight is the bias."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray

    def score(self, text: bytes) -> float:
        """Return the probability that the text has label 1."""
        return float(self._probability(self._pool(hash_words_to_buckets(text))[0]))

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        logit = (pooled * self.output[:-1]).sum(axis=-1, dtype=float) + self.output[-1]
        return 1 / (1 + np.exp(-logit.clip(-30, 30)))

    def _embed(self, buckets: np.ndarray) -> np.ndarray:
        return self.embeddings.take(np.moveaxis(buckets, -1, 0), axis=0).sum(axis=0)

    def _pool(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the word position where that window starts."""
        running_max = np.full(len(self.filters), -np.inf, np.float32)
        positions = np.zeros(len(self.filters), int)
        for start in range(0, len(buckets) - _MAX_FILTER_WIDTH + 1, _WORDS_PER_BATCH):
            embedded = self._embed(
                buckets[start : start + _WORDS_PER_BATCH + _MAX_FILTER_WIDTH - 1]
            )
            num_windows = len(embedded) - _MAX_FILTER_WIDTH + 1
            feature_maps = (
                self.filters
                @ np.hstack(
                    [
                        embedded[offset : offset + num_windows]
                        for offset in range(_MAX_FILTER_WIDTH)
                    ]
                ).T
            )
            batch_argmax = feature_maps.argmax(axis=1)
            batch_max = feature_maps[np.arange(len(batch_argmax)), batch_argmax]
            running_max, positions = np.maximum(running_max, batch_max), np.where(
                batch_max > running_max, start + batch_argmax, positions
            )
        return np.maximum(running_max + self.filter_bias, 0), positions

    def gradients(
        self, batch: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return mean log loss gradients as ([filters, filter bias, output], bucket indices, embedding gradients)."""
        pooled, positions = map(np.array, zip(*map(self._pool, batch)))
        argmax_buckets = np.array(
            [
                buckets[starts[:, None] + np.arange(_MAX_FILTER_WIDTH)]
                for buckets, starts in zip(batch, positions)
            ]
        )
        windows = self._embed(argmax_buckets).reshape(*pooled.shape, -1)

        logit_grads = (self._probability(pooled) - labels) / len(batch)
        conv_grads = logit_grads[:, None] * self.output[:-1] * (pooled > 0)
        dense_grads = [
            np.einsum("bf,bfw->fw", conv_grads, windows) * _FILTER_MASK,
            conv_grads.sum(axis=0),
            np.append(logit_grads @ pooled, logit_grads.sum()),
        ]
        word_grads = (conv_grads[:, :, None] * self.filters).reshape(-1, CHANNELS)
        return (
            dense_grads,
            argmax_buckets.ravel(),
            np.repeat(word_grads, len(HASHED_LENGTHS), axis=0),
        )


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    steps: int = 400,
    batch_size: int = 32,
    dropout: float = 0.25,
) -> TextCnn:
    """Train with Adam for the dense weights and SGD for the embeddings. ``dropout`` randomly masks buckets.

    Unless both classes are present, the model predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(0)
    labels = np.array(labels, float)
    examples = [hash_words_to_buckets(text) for text in texts]
    model = _init_model(rng, prior=(labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return model

    model.embeddings[:-1, 0] = _estimate_bucket_probabilities(examples, labels)
    model.filters[::FILTERS_PER_WIDTH, ::CHANNELS] = _FILTER_MASK[
        ::FILTERS_PER_WIDTH, ::CHANNELS
    ]
    model.output[:-1:FILTERS_PER_WIDTH] = 1

    dense_weights = [model.filters, model.filter_bias, model.output]
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in dense_weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(examples), size=batch_size)
        batch = [
            np.where(
                rng.random(examples[i].shape) < dropout, _PADDING_INDEX, examples[i]
            )
            for i in batch_indices
        ]
        dense_grads, buckets, embedding_grads = model.gradients(
            batch, labels[batch_indices]
        )
        lr = 0.02 * (1 - step / (steps + 1))
        for weights, grad, first_moment, second_moment in zip(
            dense_weights, dense_grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= (
                lr
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
        np.subtract.at(
            model.embeddings, buckets, (lr * embedding_grads).astype(np.float32)
        )
        model.embeddings[_PADDING_INDEX] = 0
    return model


def _init_model(rng: np.random.Generator, prior: float) -> TextCnn:
    embeddings = rng.standard_normal((_PADDING_INDEX + 1, CHANNELS), np.float32)
    embeddings *= 0.001
    embeddings[_PADDING_INDEX] = 0
    filters = 0.1 * rng.standard_normal(_FILTER_MASK.shape, np.float32) * _FILTER_MASK
    output = np.append(np.zeros(len(filters)), np.log(prior / (1 - prior)))
    return TextCnn(embeddings, filters, np.zeros(len(filters), np.float32), output)


def _estimate_bucket_probabilities(
    examples: Sequence[np.ndarray],
    labels: np.ndarray,
    iterations: int = 10,
    smoothing: float = 3.0,
) -> np.ndarray:
    """Estimate the probability that each bucket alone makes a text positive, using expectation maximisation.

    Words that merely co-occur with predictive ones are explained away, and smoothing shrinks rare words towards zero.
    """
    unique_buckets = [np.unique(buckets[:-_MAX_FILTER_WIDTH]) for buckets in examples]
    positives = [buckets for buckets, label in zip(unique_buckets, labels) if label]
    doc_freq = np.zeros(_PADDING_INDEX, np.float32)
    for buckets in unique_buckets:
        doc_freq[buckets] += 1

    probs = np.full(_PADDING_INDEX, 0.01)
    for _ in range(iterations):
        expected_counts = np.zeros(_PADDING_INDEX)
        for buckets in positives:
            example_probs = probs[buckets]
            expected_counts[buckets] += example_probs / max(
                1 - np.prod(1 - example_probs), 1e-9
            )
        probs = expected_counts / (doc_freq + smoothing)
    return np.sqrt(probs / max(probs.max(), 1e-9))
