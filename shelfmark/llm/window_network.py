"""A small neural network that predicts a masked token from its context window.

The context embeddings are concatenated and passed through one tanh layer. The output is a two-level
hierarchical softmax, over groups of classes and then within the group (Goodman, 2001), so 1,024
classes require computing only 64 outputs.
"""

from collections.abc import Iterator
from math import e, log2
from typing import NamedTuple

import numpy as np

from shelfmark.llm.text import lengths_to_offsets

BRANCHES = 32
CLASSES = BRANCHES**2
CONTEXT_RADIUS = 2

_PADDING_CLASS = CLASSES
_EMBEDDING_DIM = 16
_HIDDEN_DIM = 32
_BATCH_TOKENS = 4096
_TILE_TOKENS = 456
_MAX_LOGIT = 60
_EMBEDDING_PAIR_INDICES = np.arange((CLASSES + 1) * _EMBEDDING_DIM // 2).reshape(
    CLASSES + 1, -1
)
_NEIGHBOUR_OFFSETS = np.array(
    [offset for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1) if offset]
)

# Each group has its own output layer; an extra, final layer predicts the group.
_PARAMETER_SHAPES = {
    "embeddings": (CLASSES + 1, _EMBEDDING_DIM),
    "hidden_weights": (len(_NEIGHBOUR_OFFSETS) * _EMBEDDING_DIM, _HIDDEN_DIM),
    "hidden_biases": (_HIDDEN_DIM,),
    "output_weights": (BRANCHES + 1, _HIDDEN_DIM, BRANCHES),
    "output_biases": (BRANCHES + 1, BRANCHES),
}
_PARAMETER_OFFSETS = lengths_to_offsets(
    [np.prod(shape) for shape in _PARAMETER_SHAPES.values()]
)


class ContextWindows:
    """Context windows for every token in a batch of texts. Windows never cross text boundaries."""

    def __init__(self, classes: np.ndarray, text_indices: np.ndarray):
        self.classes = classes
        positions = np.arange(len(classes)) + CONTEXT_RADIUS * (text_indices + 1)
        padded = np.full(
            positions.max(initial=0) + CONTEXT_RADIUS + 1, _PADDING_CLASS, np.int16
        )
        padded[positions] = classes
        self._neighbours = np.stack(
            [padded[positions + offset] for offset in _NEIGHBOUR_OFFSETS], axis=1
        )

    def batches(
        self, token_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of token indices, each sorted by class, with their neighbours' classes."""
        for start in range(0, len(token_indices), _BATCH_TOKENS):
            batch = token_indices[start : start + _BATCH_TOKENS]
            batch = batch[np.argsort(self.classes[batch], kind="stable")]
            yield batch, self._neighbours.take(batch, axis=0).astype(np.intp)


class _Tile(NamedTuple):
    """A block of tokens sorted by class, sized so that its activations fit in the CPU cache.

    For both softmax levels, `layers` holds each token's output layer and `chosen` the flat index of
    its target logit. `segments` holds (level, layer, rows) for each row range that shares a layer.
    """

    neighbours: np.ndarray
    layers: np.ndarray
    chosen: np.ndarray
    segments: list[tuple[int, int, slice]]


class WindowNetwork:
    """A network whose parameters are views of the flat `weights` vector that tasks exchange."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        params = zip(
            np.split(weights, _PARAMETER_OFFSETS[1:-1]), _PARAMETER_SHAPES.values()
        )
        (
            self.embeddings,
            self.hidden_weights,
            self.hidden_biases,
            self.output_weights,
            self.output_biases,
        ) = (param.reshape(shape) for param, shape in params)

    @classmethod
    def untrained(cls, class_counts: np.ndarray, seed: int) -> "WindowNetwork":
        """Initialize a network that predicts the class priors regardless of context."""
        rng = np.random.default_rng(seed)
        network = cls(np.zeros(_PARAMETER_OFFSETS[-1], np.float32))
        for param in (network.embeddings, network.hidden_weights):
            param[:] = rng.normal(scale=0.15, size=param.shape)
        counts_by_group = class_counts.reshape(BRANCHES, BRANCHES) + 0.01
        counts = np.vstack([counts_by_group, counts_by_group.sum(axis=1)])
        network.output_biases[:] = np.log(counts / counts.sum(axis=1, keepdims=True))
        return network

    def log_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the log probability of each token's class, given its context."""
        layers = _Layers(self)
        log_probs = np.empty(len(windows.classes))
        for batch, neighbours in windows.batches(
            np.argsort(windows.classes, kind="stable")
        ):
            tiles = _iter_tiles(neighbours, windows.classes[batch])
            branch_probs = np.hstack(
                [layers.chosen_shares(tile) for tile in tiles], dtype=float
            )
            log_probs[batch] = np.log(branch_probs[0] * branch_probs[1])
        return log_probs

    def gradient(self, neighbours: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood. `targets` must be sorted."""
        layers = _Layers(self)
        grads = WindowNetwork(np.zeros_like(self.weights))
        for tile in _iter_tiles(neighbours, targets):
            layers.add_gradient(tile, grads)
        return grads.weights * (1 / len(targets))


class _Layers:
    """Forward and backward passes, with weights laid out for fast matrix multiplication."""

    def __init__(self, network: WindowNetwork):
        self._embeddings = network.embeddings
        self._hidden_weights = network.hidden_weights
        self._hidden_biases = np.tile(network.hidden_biases, (_TILE_TOKENS, 1))
        # Rescale to base 2 because exp2 is cheaper than exp.
        self._output_weights = list(network.output_weights * log2(e))
        self._output_biases = network.output_biases * log2(e)
        self._hidden_transposed = network.hidden_weights.T.copy()
        self._output_transposed = list(network.output_weights.swapaxes(1, 2).copy())
        self._ones = np.ones(_TILE_TOKENS, network.weights.dtype)

    def chosen_shares(self, tile: _Tile) -> np.ndarray:
        """Return the probability of each token's target branch at both softmax levels."""
        _, _, exp_logits, normalizers = self._forward(tile)
        return exp_logits.take(tile.chosen) / normalizers

    def add_gradient(self, tile: _Tile, grads: WindowNetwork) -> None:
        inputs, hidden, logit_grads, normalizers = self._forward(tile)
        logit_grads *= (1 / normalizers)[..., None]
        logit_grads.ravel()[tile.chosen] -= 1

        ones = self._ones[: len(hidden)]
        level_grads = np.empty((2, *hidden.shape), hidden.dtype)
        for level, layer, rows in tile.segments:
            segment_grads = logit_grads[level, rows]
            grads.output_weights[layer] += hidden[rows].T.dot(segment_grads)
            grads.output_biases[layer] += ones[rows].dot(segment_grads)
            segment_grads.dot(self._output_transposed[layer], level_grads[level, rows])
        hidden_grads = level_grads[0] + level_grads[1]
        hidden_grads *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        grads.hidden_weights += hidden_grads.T.dot(inputs).T
        grads.hidden_biases += ones.dot(hidden_grads)

        # View float pairs as complex numbers to scatter-add two values per operation.
        pair_dtype = np.result_type(hidden, np.complex64)
        input_grads = hidden_grads.dot(self._hidden_transposed, inputs).view(pair_dtype)
        indices = _EMBEDDING_PAIR_INDICES.take(tile.neighbours, axis=0)
        np.add.at(
            grads.embeddings.view(pair_dtype).ravel(),
            indices.ravel(),
            input_grads.ravel(),
        )

    def _forward(self, tile: _Tile) -> tuple[np.ndarray, ...]:
        """Return the inputs, hidden activations, exponentiated logits and softmax normalizers."""
        inputs = self._embeddings.take(tile.neighbours, axis=0).reshape(
            len(tile.neighbours), -1
        )
        hidden = inputs.dot(self._hidden_weights)
        hidden += self._hidden_biases[: len(hidden)]
        np.tanh(hidden, out=hidden)
        logits = np.empty((2, len(hidden), BRANCHES), hidden.dtype)
        for level, layer, rows in tile.segments:
            hidden[rows].dot(self._output_weights[layer], logits[level, rows])
        logits += self._output_biases.take(tile.layers, axis=0)
        exp_logits = np.exp2(
            logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        return inputs, hidden, exp_logits, exp_logits @ self._ones[:BRANCHES]


class Trainer:
    """Trains a copy of a network with Adam (Kingma and Ba, 2015) and counts processed tokens."""

    def __init__(self, weights: np.ndarray, rate: float, seed: int):
        self.network = WindowNetwork(weights.copy())
        self.tokens = 0
        self._rate = rate
        self._random = np.random.default_rng(seed)
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def learn(self, windows: ContextWindows) -> None:
        """Run one epoch of masked-token training over `windows`, in random order."""
        for batch, neighbours in windows.batches(
            self._random.permutation(len(windows.classes))
        ):
            grads = self.network.gradient(neighbours, windows.classes[batch])
            self._steps += 1
            self._mean += 0.1 * (grads - self._mean)
            self._square += 0.01 * (grads * grads - self._square)
            step_size = (
                self._rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
            )
            self.network.weights -= (
                step_size * self._mean / (np.sqrt(self._square) + 1e-6)
            )
        self.tokens += len(windows.classes)


def _iter_tiles(neighbours: np.ndarray, targets: np.ndarray) -> Iterator[_Tile]:
    groups = (targets // BRANCHES).astype(np.intp)
    layers = np.stack([np.full_like(groups, BRANCHES), groups])
    branches = np.stack([groups, targets - groups * BRANCHES])
    offsets = np.searchsorted(groups, np.arange(BRANCHES + 1)).tolist()
    for start in range(0, len(targets), _TILE_TOKENS):
        end = min(start + _TILE_TOKENS, len(targets))
        segments = [(0, BRANCHES, slice(None))] + [
            (
                1,
                group,
                slice(max(offsets[group] - start, 0), offsets[group + 1] - start),
            )
            for group in range(groups[start], groups[end - 1] + 1)
        ]
        target_indices = np.arange(0, 2 * (end - start) * BRANCHES, BRANCHES).reshape(
            2, -1
        )
        target_indices += branches[:, start:end]
        yield _Tile(
            neighbours[start:end], layers[:, start:end], target_indices, segments
        )
