"""A convolutional text classifier in NumPy.

See Kim, "Convolutional Neural Networks for Sentence Classification" (2014). A word's vector is the
sum of two hashed embeddings, one for the word and one for its stem, so no vocabulary is stored and
inflected forms share parameters. The vectors pass through convolution filters of several widths,
max-over-time pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackspark.llm.adam import Adam
from trackspark.llm.words import hash_strings, split_terms, text_slices

STEM_LETTERS = 5
# Additive smoothing for odds ratios: a pseudocount of texts per label that contain every word.
PRIOR_TEXTS = 3
# Words with log odds within this margin of their text's maximum may be exempted from dropout.
ODDS_NOISE = 2.0
# Long texts are convolved in chunks of this many words to bound memory use.
STRETCH = 4096
# Bytes of training text tokenized per batch.
ENCODED_BYTES = 1 << 20


@dataclass(frozen=True)
class ConvolutionSettings:
    """Network architecture and training hyperparameters."""

    hash_rows: int = 1 << 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 12
    batch_texts: int = 32
    steps: int = 800
    rate: float = 0.01
    embedding_rate: float = 0.5
    word_dropout: float = 0.3
    seed: int = 0


class ConvolutionalClassifier:
    """Binary text classifier that predicts the probability of label 1."""

    def __init__(self, settings: ConvolutionSettings = ConvolutionSettings()):
        self.settings = settings
        self.reach = max(settings.widths)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        # Filters are padded to the maximum width; the mask zeroes weights beyond each one's width.
        self.mask = (
            np.repeat(np.arange(self.reach), settings.dimensions) < widths[:, None]
        )
        init_std = (widths[:, None] * settings.dimensions) ** -0.5
        filters = np.random.default_rng(settings.seed).normal(
            0, init_std, self.mask.shape
        )
        self.embeddings = np.zeros(
            (settings.hash_rows, settings.dimensions), np.float32
        )
        self.weights = {
            "filters": (filters * self.mask).astype(np.float32),
            "filter_bias": np.zeros(len(widths), np.float32),
            "output": np.full(len(widths), 1 / len(widths), np.float32),
            "output_bias": np.zeros(1, np.float32),
        }

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability for each untruncated text; one with no words gets the base rate."""
        return np.array(
            [self._probability(self._peaks(rows)[0]) for rows in self.encode(texts)]
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's word and stem embedding indices, with shape (words, 2)."""
        terms = split_terms(texts)
        stems = pc.utf8_slice_codeunits(terms.vocabulary, 0, STEM_LETTERS)
        hashes = np.stack(
            [hash_strings(terms.vocabulary), hash_strings(stems, seed=1)], axis=1
        )
        rows = (hashes % np.uint64(self.settings.hash_rows)).astype(np.int32)
        return [rows.take(terms[i], axis=0) for i in range(len(terms))]

    def fit(
        self, texts: pa.ChunkedArray, labels: np.ndarray, positive_rate: float
    ) -> None:
        """Train on labelled texts. If either class is missing, fit only the base rate.

        Batches are class-balanced. After training, the output bias is adjusted for
        ``positive_rate``, the prevalence of label 1 among the texts to be scored.
        """
        if 0 < labels.sum() < len(labels):
            self._descend(texts, labels)
        prior = np.clip(positive_rate, 1e-6, 1 - 1e-6)
        self.weights["output_bias"] += np.log(prior / (1 - prior))

    def _descend(self, texts: pa.ChunkedArray, labels: np.ndarray) -> None:
        settings = self.settings
        chunks = (
            pa.array(texts[text_slice])
            for text_slice in text_slices(texts, ENCODED_BYTES)
        )
        encoded = [rows for chunk in chunks for rows in self.encode(chunk)]
        # With random initialization, max pooling would need many passes to find predictive words.
        log_odds = self._log_odds(encoded, labels)
        self.embeddings[:, 0] = log_odds
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        rng = np.random.default_rng(settings.seed)
        optimizer = Adam(self.weights)
        for step in range(settings.steps):
            batch = np.concatenate(
                [
                    rng.choice(indices, settings.batch_texts // 2)
                    for indices in class_indices
                ]
            )
            batch_inputs = [self._drop_words(encoded[i], log_odds, rng) for i in batch]
            gradients, rows, row_gradients = self.gradients(batch_inputs, labels[batch])
            decay = 1 - step / settings.steps
            optimizer.step(gradients, settings.rate * decay)
            np.subtract.at(
                self.embeddings, rows, settings.embedding_rate * decay * row_gradients
            )

    def gradients(
        self, encoded: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients for ``weights``, the affected embedding row indices and their
        gradients. Gradients flow only through the window selected by each filter's max pooling.
        """
        gradients = {name: np.zeros_like(param) for name, param in self.weights.items()}
        row_indices, row_gradients = [], []
        for rows, label in zip(encoded, labels):
            pooled, positions = self._peaks(rows)
            logit_grad = (self._probability(pooled) - float(label)) / len(encoded)
            pooled_grads = logit_grad * self.weights["output"] * (pooled > 0)
            word_indices = positions[:, None] + np.arange(self.reach)
            in_bounds = word_indices < len(rows)
            window_rows = rows[word_indices[in_bounds]]
            windows = np.zeros(
                (*word_indices.shape, self.settings.dimensions), self.embeddings.dtype
            )
            windows[in_bounds] = self._vectors(window_rows)

            gradients["output_bias"] += logit_grad
            gradients["output"] += logit_grad * pooled
            gradients["filter_bias"] += pooled_grads
            gradients["filters"] += pooled_grads[:, None] * windows.reshape(
                self.mask.shape
            )
            word_grads = (pooled_grads[:, None] * self.weights["filters"]).reshape(
                windows.shape
            )
            row_indices.append(window_rows.ravel())
            row_gradients.append(
                np.repeat(word_grads[in_bounds], rows.shape[1], axis=0)
            )
        gradients["filters"] *= self.mask
        return gradients, np.concatenate(row_indices), np.concatenate(row_gradients)

    def _log_odds(
        self, encoded: Sequence[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return each embedding row's smoothed log frequency ratio of label 1 to 0, floored at 0."""
        doc_counts = np.zeros((2, self.settings.hash_rows))
        for rows, label in zip(encoded, labels):
            doc_counts[label, rows.ravel()] += 1
        class_counts = np.bincount(labels, minlength=2)[:, None]
        doc_freqs = doc_counts / class_counts + PRIOR_TEXTS / class_counts.min()
        return np.maximum(np.log(doc_freqs[1] / doc_freqs[0]), 0)

    def _drop_words(
        self, rows: np.ndarray, log_odds: np.ndarray, random: np.random.Generator
    ) -> np.ndarray:
        """Apply word dropout so that max pooling also selects weaker features.

        One word, sampled by its log odds, is always kept so the text retains evidence of its label.
        """
        keep_mask = random.random(len(rows)) >= self.settings.word_dropout
        if len(rows):
            keep_mask[
                np.argmax(
                    log_odds[rows].sum(axis=1) + random.random(len(rows)) * ODDS_NOISE
                )
            ] = True
        return rows[keep_mask]

    def _vectors(self, rows: np.ndarray) -> np.ndarray:
        return self.embeddings.take(rows[:, 0], axis=0) + self.embeddings.take(
            rows[:, 1], axis=0
        )

    def _peaks(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's max-pooled ReLU activation and the start index of its window."""
        filters = self.weights["filters"]
        pooled = np.zeros(len(filters), filters.dtype)
        positions = np.zeros(len(filters), np.int64)
        padding = np.zeros((self.reach - 1, self.settings.dimensions), filters.dtype)
        for start in range(0, len(rows), STRETCH):
            count = min(STRETCH, len(rows) - start)
            chunk = self._vectors(rows[start : start + count + len(padding)])
            vectors = np.concatenate([chunk, padding])
            windows = np.hstack(
                [vectors[shift : shift + count] for shift in range(self.reach)]
            )
            responses = filters @ windows.T
            max_indices = responses.argmax(axis=1)
            chunk_max = (
                responses[np.arange(len(filters)), max_indices]
                + self.weights["filter_bias"]
            )
            positions = np.where(chunk_max > pooled, start + max_indices, positions)
            pooled = np.maximum(chunk_max, pooled)
        return pooled, positions

    def _probability(self, pooled: np.ndarray) -> float:
        logit = float(pooled @ self.weights["output"] + self.weights["output_bias"][0])
        return float(np.exp(-np.logaddexp(0, -logit)))
