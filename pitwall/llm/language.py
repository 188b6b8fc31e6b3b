"""Language identification with a string kernel (Popescu and Ionescu, 2013).

The kernel counts the distinct character n-grams of length one to four that two texts share,
normalised to 1 for identical texts. One-vs-rest kernel ridge regression is fitted using a Nyström
approximation with a few hundred landmarks. N-grams are matched by 64-bit hash.
Per-n-gram weights are precomputed from the landmark coefficients, so a text is scored by summing the
weights of its n-grams. Long texts are split into windows whose scores are averaged, since the
many rare n-grams in a book-length text would dilute those that identify its language.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.corpus import has_letter, with_struct_fields
from pitwall.llm.sampling import SampleLimits, labelled_sample
from pitwall.llm.words import GOLDEN_RATIO_64, to_letter_codes, mix64
from pitwall.llm.workers import map_texts

UNDETERMINED = "und"
MIN_SCORE = 0.3
TRAINING_SAMPLE_LIMITS = SampleLimits(documents=2000, text_bytes=16 << 20)

MAX_NGRAM = 4

_WINDOW_LETTERS = 1 << 14
_EXCERPT_BYTES = (16, 32, 64, 128, 256)


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. ``weights`` has one row per sorted n-gram hash and one column per language."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, texts: Sequence[bytes], labels: Sequence[str], landmarks: int, ridge: float
    ) -> "LanguageModel":
        """Fit the model, using the first ``landmarks`` training examples as landmarks.

        The training set is augmented with an excerpt of each text so that short inputs are not penalised.
        """
        if not texts:
            return cls(
                (UNDETERMINED,), np.zeros(0, np.uint64), np.zeros((0, 1), np.float32)
            )
        languages, class_ids = np.unique(labels, return_inverse=True)
        examples = [
            example
            for text_index, text in enumerate(texts)
            for example in (text, _extract_excerpt(text, text_index))
        ]
        targets = np.eye(len(languages))[np.repeat(class_ids, 2)]

        index = _LandmarkIndex(examples[:landmarks])
        kernel = np.array(
            [
                np.mean([*map(index.kernel, _iter_ngram_windows(example))], axis=0)
                for example in examples
            ]
        )
        landmark_kernel = np.array(
            [index.kernel(ngram_hashes(example)) for example in examples[:landmarks]]
        )
        normal_matrix = kernel.T @ kernel + ridge * (
            landmark_kernel + 1e-4 * np.eye(len(landmark_kernel))
        )
        coefficients = np.linalg.solve(normal_matrix, kernel.T @ targets)
        return cls(tuple(languages.tolist()), index.ngrams, index.weights(coefficients))

    def predict(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its score clipped to [0, 1]. Ties are broken alphabetically."""
        scores = np.zeros((len(texts), len(self.languages)))
        for row, text in zip(scores, texts):
            row[:] = np.mean([*map(self._values, _iter_ngram_windows(text))], axis=0)
        return np.array(self.languages)[scores.argmax(axis=1)], scores.max(axis=1).clip(
            0, 1
        )

    def _values(self, hashes: np.ndarray) -> np.ndarray:
        matched_weights = self.weights.take(
            _find_hash_indices(hashes, self.ngrams), axis=0
        )
        return matched_weights.sum(axis=0, dtype=float) / np.sqrt(len(hashes))


class _LandmarkIndex:
    """Inverted index from n-grams to landmarks, so kernel cost scales with the number of shared n-grams."""

    def __init__(self, texts: Sequence[bytes]):
        hashes_per_text = [ngram_hashes(text) for text in texts]
        self.ngrams = _unique_hashes(hashes_per_text)
        self._norms = np.sqrt([len(hashes) for hashes in hashes_per_text])
        self._rows = [
            _find_hash_indices(hashes, self.ngrams).astype(np.int32)
            for hashes in hashes_per_text
        ]
        self._counts = np.zeros(len(self.ngrams), np.int32)
        for ngram_ids in self._rows:
            self._counts[ngram_ids] += 1

        # Each n-gram's posting list is stored contiguously and filled back to front.
        self._starts = np.cumsum(self._counts)
        self._holders = np.empty(self._starts[-1], np.int32)
        for landmark_id, ngram_ids in enumerate(self._rows):
            self._starts[ngram_ids] -= 1
            self._holders[self._starts[ngram_ids]] = landmark_id

    def kernel(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the kernel between a text, given as n-gram hashes, and each landmark."""
        ngram_ids = _find_hash_indices(hashes, self.ngrams)
        counts = self._counts[ngram_ids]
        posting_offsets = np.repeat(
            self._starts[ngram_ids] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())
        shared_counts = np.bincount(
            self._holders.take(posting_offsets), minlength=len(self._norms)
        )
        return shared_counts / (self._norms * np.sqrt(len(hashes)))

    def weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        weights = np.zeros((len(self.ngrams), coefficients.shape[1]), np.float32)
        for ngram_ids, contribution in zip(
            self._rows, coefficients / self._norms[:, None]
        ):
            weights[ngram_ids] += contribution
        return weights


def train_language_model(
    docs_df: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE_LIMITS,
    landmarks: int = 384,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train on a sample of ``docs_df`` capped by ``limits``, using ``lang`` as the label. Null labels are ignored.

    Allow a few dozen ``landmarks`` per language. With no training examples, the model always predicts ``und``.
    """
    return LanguageModel.fit(
        *labelled_sample(docs_df, "lang", limits), landmarks, ridge
    )


def identify_language(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, which is near 1 for a confident match and near 0 for an unknown script.

    Both depend only on ``text``, so duplicate texts get the same prediction. Text that is null or has no
    letters gets ``und`` with score 0. No shuffle is needed; the broadcast model has one row per known n-gram.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.BinaryArray) -> pa.Array:
        languages, scores = broadcast_model.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )

    predictions_df = with_struct_fields(
        docs_df,
        map_texts(
            docs_df.sparkSession, predict_batch, "lang_pred STRING, score DOUBLE"
        ),
    )
    fallback = {"lang_pred": UNDETERMINED, "score": 0.0}
    return predictions_df.withColumns(
        {
            name: F.when(has_letter(), F.col(name)).otherwise(v)
            for name, v in fallback.items()
        }
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Apply :func:`identify_language` and keep documents in one of ``languages`` that score at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If it has none, only texts without letters are dropped.
    """
    if not languages and model.languages == (UNDETERMINED,):
        return identify_language(docs_df.filter(has_letter()), model)
    allowed_languages = [
        language
        for language in languages or model.languages
        if language != UNDETERMINED
    ]
    return identify_language(docs_df, model).filter(
        F.col("lang_pred").isin(allowed_languages) & (F.col("score") >= min_score)
    )


def ngram_hashes(text: bytes) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct n-grams. Word boundaries count as characters."""
    return _unique_hashes(list(_iter_ngram_windows(text)))


def _iter_ngram_windows(text: bytes) -> Iterator[np.ndarray]:
    """Yield n-gram hashes for equal-sized windows of a text, which overlap so no n-gram is lost at a boundary."""
    codes = to_letter_codes(text)
    window_size = math.ceil(len(codes) / math.ceil(len(codes) / _WINDOW_LETTERS))
    for start in range(0, len(codes), window_size):
        unigram_hashes = mix64(
            codes[start : start + window_size + MAX_NGRAM - 1] + np.uint64(1)
        )
        hashes_by_length = [unigram_hashes]
        for offset in range(1, MAX_NGRAM):
            hashes_by_length.append(
                hashes_by_length[-1][:-1] * GOLDEN_RATIO_64 + unigram_hashes[offset:]
            )
        yield _unique_hashes(hashes_by_length)


def _unique_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.concatenate(hash_arrays)
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _find_hash_indices(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return the indices of ``hashes`` in the sorted ``vocabulary``, skipping any that are missing."""
    indices = np.searchsorted(vocabulary, hashes)
    return (
        indices[vocabulary.take(indices, mode="clip") == hashes]
        if len(vocabulary)
        else indices[:0]
    )


def _extract_excerpt(text: bytes, text_index: int) -> bytes:
    """Return a few words from the middle of a text. ``text_index`` selects the excerpt length."""
    start = text.rfind(b" ", 0, len(text) // 2) + 1
    end = start + _EXCERPT_BYTES[text_index % len(_EXCERPT_BYTES)]
    return text[start : max(end, text.find(b" ", end, end + 32))]
