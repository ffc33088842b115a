"""A byte-level bidirectional GRU (gated recurrent unit) network in NumPy.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). One GRU runs
forwards and one backwards; a softmax over their hidden states labels every position.

Texts are split into segments that are processed in batches, each with overlapping context bytes to
warm up the hidden states. A time step is therefore one matrix product for many segments, and a very
long text takes no more time steps than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trackspark.llm.adam import Adam
from trackspark.llm.words import concat_ranges

# Padding token for positions before the start and after the end of a text.
PAD_TOKEN = 256
SEGMENT_BYTES = 160
CONTEXT_BYTES = 12
BATCH_SEGMENTS = 512
# Fraction of training snippets that switch to another text partway through.
CHANGING_SHARE = 0.25
# Sequence order for the forward and backward GRUs.
DIRECTIONS = (slice(None), slice(None, None, -1))


@dataclass(frozen=True)
class RecurrentSettings:
    """Network size and training hyperparameters."""

    units: int = 16
    snippet_bytes: int = 64
    batch_snippets: int = 64
    steps: int = 600
    rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class ByteBatch:
    """A batch of UTF-8 encoded texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> ByteBatch:
        binary = texts.fill_null("").cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
        return cls(np.frombuffer(data or b"\0", np.uint8), offsets)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def snippets(
        self, text_ids: np.ndarray, starts: np.ndarray, length: int
    ) -> np.ndarray:
        """Return tokens from each start, shaped (length, snippets), padded with ``PAD_TOKEN``."""
        positions = self.offsets[text_ids] + starts + np.arange(length)[:, None]
        in_bounds = (positions >= self.offsets[text_ids]) & (
            positions < self.offsets[text_ids + 1]
        )
        return np.where(
            in_bounds, self.data.take(positions, mode="clip"), np.intp(PAD_TOKEN)
        )


class ByteTagger:
    """Sequence tagger that predicts probabilities over ``classes`` labels for every byte."""

    def __init__(self, classes: int, settings: RecurrentSettings = RecurrentSettings()):
        self.classes, self.settings = classes, settings
        rng = np.random.default_rng(settings.seed)
        units = settings.units
        # The first axis is the direction; the second is update gate, reset gate and candidate.
        weights = {
            "input": rng.normal(0, 0.3, (2, 3, PAD_TOKEN + 1, units)),
            "recurrent": rng.normal(0, units**-0.5, (2, 3, units, units)),
            "output": rng.normal(0, units**-0.5, (2, classes, units)),
            "bias": np.zeros((classes, 1)),
        }
        self.weights = {
            name: array.astype(np.float32) for name, array in weights.items()
        }

    def tag(
        self, texts: ByteBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Label every byte in input order, in batches of up to ``BATCH_SEGMENTS`` segments.

        Yields each segment's text index, the tokens shaped (``SEGMENT_BYTES``, segments), and their
        probabilities shaped (``SEGMENT_BYTES``, classes, segments).
        """
        segment_counts = -(-texts.lengths // SEGMENT_BYTES)
        text_ids = np.repeat(np.arange(len(segment_counts)), segment_counts)
        starts = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts) * SEGMENT_BYTES
            - CONTEXT_BYTES
        )
        for batch_start in range(0, len(text_ids), BATCH_SEGMENTS):
            batch = slice(batch_start, batch_start + BATCH_SEGMENTS)
            tokens = texts.snippets(
                text_ids[batch], starts[batch], SEGMENT_BYTES + 2 * CONTEXT_BYTES
            )
            logits = self.weights["bias"]
            for direction, order in enumerate(DIRECTIONS):
                steps = self._read(direction, tokens[order][:-CONTEXT_BYTES])
                layer = self.weights["output"][direction]
                direction_logits = np.stack([layer @ state.T for state, *_ in steps])
                logits = logits + direction_logits[CONTEXT_BYTES:][order]
            yield text_ids[batch], tokens[CONTEXT_BYTES:-CONTEXT_BYTES], _softmax(
                logits
            )

    def fit(self, texts: ByteBatch, labels: np.ndarray) -> None:
        """Train on random snippets, assigning each byte the label of its text.

        Sampling is class-balanced, and snippets may extend past the ends of their texts. Some are
        spliced with another snippet so that the network learns label transitions.
        """
        settings = self.settings
        rng = np.random.default_rng(settings.seed)
        optimizer = Adam(self.weights)
        sample_weights = 1 / np.bincount(labels)[labels]
        lengths = texts.lengths
        shape = (settings.steps, settings.batch_snippets)
        for step, batch in enumerate(
            rng.choice(len(labels), shape, p=sample_weights / sample_weights.sum())
        ):
            starts = rng.integers(lengths[batch] + 1) - settings.snippet_bytes // 2
            tokens = texts.snippets(batch, starts, settings.snippet_bytes)
            splice_points = (
                rng.random(len(batch)) * settings.snippet_bytes / CHANGING_SHARE
            )
            splice_mask = np.arange(settings.snippet_bytes)[:, None] > splice_points
            _, gradients = self.loss_and_gradients(
                np.where(splice_mask, tokens[:, ::-1], tokens),
                np.where(splice_mask, labels[batch][::-1], labels[batch]),
            )
            optimizer.step(gradients, settings.rate * (1 - step / settings.steps))

    def loss_and_gradients(
        self, tokens: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Compute the mean per-byte cross-entropy loss and its gradients for a batch of snippets."""
        output_weights = self.weights["output"]
        caches = [
            list(self._read(direction, tokens[order]))
            for direction, order in enumerate(DIRECTIONS)
        ]
        states = [
            np.stack([state for state, *_ in cache])[order]
            for cache, order in zip(caches, DIRECTIONS)
        ]
        projections = sum(
            layer @ state.swapaxes(1, 2) for layer, state in zip(output_weights, states)
        )
        probabilities = _softmax(projections + self.weights["bias"])

        token_mask = (tokens != PAD_TOKEN)[:, None]
        loss_weights = (token_mask / max(token_mask.sum(), 1)).astype(
            output_weights.dtype
        )
        one_hot = np.arange(self.classes)[:, None] == labels[..., None, :]
        loss = -(loss_weights * one_hot * np.log(probabilities + 1e-30)).sum()
        grad_logits = loss_weights * (probabilities - one_hot)

        gradients = {name: np.zeros_like(array) for name, array in self.weights.items()}
        gradients["bias"][:, 0] = grad_logits.sum(axis=(0, 2))
        for direction, order in enumerate(DIRECTIONS):
            gradients["output"][direction] = (grad_logits @ states[direction]).sum(
                axis=0
            )
            grad_states = grad_logits.swapaxes(1, 2) @ output_weights[direction]
            gradients["input"][direction], gradients["recurrent"][direction] = (
                self._back_through_time(
                    direction, tokens[order], caches[direction], grad_states[order]
                )
            )
        return float(loss), gradients

    def _read(
        self, direction: int, tokens: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Run one GRU, yielding each step's hidden state and the activations needed for backprop."""
        embeddings = self.weights["input"][direction]
        recurrent = self.weights["recurrent"][direction]
        state = np.zeros((tokens.shape[1], self.settings.units), embeddings.dtype)
        for step_tokens in tokens:
            input_proj = embeddings.take(step_tokens, axis=1)
            hidden_proj = state @ recurrent
            update, reset = _sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            prev_state = state
            state = candidate + update * (state - candidate)
            yield state, prev_state, update, reset, candidate, hidden_proj[2]

    def _back_through_time(
        self,
        direction: int,
        tokens: np.ndarray,
        cache: list[tuple[np.ndarray, ...]],
        grad_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time to get one direction's embedding and recurrent gradients."""
        recurrent = self.weights["recurrent"][direction]
        grad_recurrent = np.zeros_like(recurrent)
        grad_input_projs = []
        grad_carry = 0
        for step in reversed(range(len(cache))):
            _, prev_state, update, reset, candidate, hidden_proj = cache[step]
            grad_state = grad_carry + grad_states[step]
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_update = grad_state * (prev_state - candidate) * update * (1 - update)
            grad_reset = grad_candidate * hidden_proj * reset * (1 - reset)
            grad_input_projs.append(
                np.hstack([grad_update, grad_reset, grad_candidate])
            )
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * reset]
            )
            grad_recurrent += prev_state.T @ grad_hidden_proj
            grad_carry = grad_state * update + (
                grad_hidden_proj @ recurrent.swapaxes(1, 2)
            ).sum(axis=0)
        one_hot = (np.arange(PAD_TOKEN + 1)[:, None] == tokens[::-1].ravel()).astype(
            recurrent.dtype
        )
        grad_embeddings = (one_hot @ np.concatenate(grad_input_projs)).reshape(
            PAD_TOKEN + 1, 3, -1
        )
        return grad_embeddings.swapaxes(0, 1), grad_recurrent


def _sigmoid(values: np.ndarray) -> np.ndarray:
    """Apply the sigmoid in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
    return values


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
