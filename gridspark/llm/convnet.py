"""A NumPy convolutional text classifier over hashed word embeddings, based on Kim (2014).

A word's embedding is the sum of several rows of one embedding table: two indexed by its hash, so that words colliding
on one row remain distinguishable, and one per stem, shared with the word's other forms. Filters of several widths are
convolved over the embeddings. Each keeps its top k activations (k-max pooling; Kalchbrenner et al., 2014), so that a
single suspicious word can score lower than several. A logistic layer combines these with the text length.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided

from gridspark.llm.words import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    NormalizedText,
    mix64,
    hash_ngrams,
)

_WORDS_AT_ONCE = 1 << 11
_CODE = np.dtype([("hash", np.uint32), ("head", np.uint64)])

# Activations within this tolerance are treated as duplicates: the same words, up to floating-point error.
_SAME_RESPONSE = 1e-4


def encode_words(texts: pa.Array) -> list[np.ndarray]:
    """Encode each text as an array holding every word's ``hash`` and leading bytes (``head``)."""
    normalized = NormalizedText(texts)
    codes = np.empty(len(normalized.words.hashes), _CODE)
    codes["hash"], codes["head"] = normalized.words.hashes >> 32, normalized.heads()
    return normalized.words._replace(hashes=codes).per_text()


@dataclass(frozen=True)
class ConvNetConfig:
    """Network hyperparameters.

    The embedding table has shape ``(2 ** table_bits, dimensions)``. Each word has one stem per prefix length in
    ``stem_bytes`` (at most 8 bytes). There are ``filters`` filters per width, each keeping ``peaks`` activations.
    """

    table_bits: int = 19
    dimensions: int = 8
    stem_bytes: tuple[int, ...] = (4, 5, 6, 7)
    widths: tuple[int, ...] = (1, 2, 3)
    filters: int = 8
    peaks: int = 4


class ConvNet:
    def __init__(self, shape: ConvNetConfig, rng: np.random.Generator):
        self.shape = shape
        self.table = np.zeros((1 << shape.table_bits, shape.dimensions), np.float32)
        # Zero-pad every filter to the maximum width.
        widths = np.repeat(shape.widths, shape.filters)
        self.in_use = (
            np.arange(widths.max() * shape.dimensions)
            < widths[:, None] * shape.dimensions
        )
        self.filters = (rng.normal(0, 0.3, self.in_use.shape) * self.in_use).astype(
            np.float32
        )
        self.offsets = np.zeros(len(widths), np.float32)
        # One weight per pooled activation of each filter, one for the text length, and the intercept.
        self.weights = np.zeros(len(widths) * shape.peaks + 2, np.float32)

    def rows(self, words: np.ndarray) -> np.ndarray:
        """Return the embedding table row indices for ``words``, with one column per word."""
        prefixes = np.ascontiguousarray(words["head"])
        masks = BYTE_MASKS[list(self.shape.stem_bytes), None]
        word_hashes = mix64(prefixes * GOLDEN_RATIO_64 + words["hash"])
        return (
            np.vstack(
                [word_hashes, word_hashes >> 32, mix64(prefixes & masks | ~masks)]
            )
            & len(self.table) - 1
        ).view(np.int64)

    def pool(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top distinct activations over the whole text, clipped at 0, and their word positions.

        A repeated word contributes only once. Activations are computed in chunks, so their memory use is bounded.
        """
        top_values, positions = _k_max_pool(self._responses(rows, 0), self.shape.peaks)
        for start in range(_WORDS_AT_ONCE, rows.shape[1], _WORDS_AT_ONCE):
            chunk_values, offsets = _k_max_pool(
                self._responses(rows, start), self.shape.peaks
            )
            top_values, top_indices = _k_max_pool(
                np.hstack([top_values, chunk_values]), self.shape.peaks
            )
            positions = np.take_along_axis(
                np.hstack([positions, start + offsets]), top_indices, 1
            )
        return top_values, positions

    def features(self, pooled: np.ndarray, n_words: int) -> np.ndarray:
        return np.concatenate([pooled.ravel(), [np.log1p(n_words) / 2 - 3, 1]])

    def score(self, words: np.ndarray) -> float:
        """Return the predicted probability that the text belongs to the positive class."""
        return _sigmoid(
            self.weights @ self.features(self.pool(self.rows(words))[0], len(words))
        )

    def _responses(self, rows: np.ndarray, start: int) -> np.ndarray:
        """Compute each filter's activation at each word of a chunk. The last windows extend into the next chunk."""
        width = max(self.shape.widths)
        dimensions = self.shape.dimensions
        n_windows = min(rows.shape[1] - start, _WORDS_AT_ONCE)
        embeddings = np.zeros((n_windows + width - 1, dimensions), np.float32)
        for indices in rows[:, start : start + len(embeddings)]:
            embeddings[: len(indices)] += self.table.take(indices, 0)
        windows = np.ascontiguousarray(
            as_strided(embeddings, (n_windows, width * dimensions), embeddings.strides)
        )
        activations = self.filters @ windows.T
        activations += self.offsets[:, None]
        return activations


def train(
    texts: Sequence[np.ndarray],
    labels: np.ndarray,
    shape: ConvNetConfig = ConvNetConfig(),
    steps: int = 12_000,
    seed: int = 0,
) -> ConvNet:
    """Train a network on ``encode_words`` output and 0/1 labels for ``steps`` AdaGrad steps, one text per step.

    With only one class present, every text scores close to that label. With no labels, every text scores close to 0.
    """
    rng = np.random.default_rng(seed)
    net = ConvNet(shape, rng)
    if len(set(labels.tolist())) < 2:
        net.weights[-1] = 8 if labels.any() else -8
        return net
    weights = _compute_dedup_weights(texts)
    evidence = _LabelEvidence(net, texts, labels, weights)
    optimizer = _AdaGrad(net)
    evidence.start(rng)
    for i in rng.choice(len(texts), steps, p=weights / weights.sum()):
        rows = net.rows(texts[i])
        with evidence.leaving_out(rows.ravel(), labels[i], weights[i]):
            optimizer.step(rows, labels[i])
    return net


def _k_max_pool(activations: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top ``k`` distinct values, clipped at 0, and their column indices. Mutates ``activations``."""
    top_values = np.zeros((k, len(activations)), np.float32)
    positions = np.zeros((k, len(activations)), np.int64)
    row_starts = np.arange(len(activations)) * activations.shape[1]
    for rank in range(k if activations.size else 0):
        if rank:
            np.putmask(
                activations,
                activations >= (top_values[rank - 1] - _SAME_RESPONSE)[:, None],
                -np.inf,
            )
        positions[rank] = activations.argmax(1)
        top_values[rank] = activations.take(row_starts + positions[rank])
    return np.maximum(top_values.T, 0), positions.T


def _sigmoid(logit: float) -> float:
    return float(0.5 + 0.5 * np.tanh(logit / 2))


def _compute_dedup_weights(texts: Sequence[np.ndarray]) -> np.ndarray:
    """Weight each text by roughly 1 / its number of exact and near duplicates, so that they count as one sample."""
    sketches = [
        np.unique(np.sort(hash_ngrams(words["hash"].astype(np.uint64), 4))[:16])
        for words in texts
    ]
    hashes, counts = np.unique(np.concatenate(sketches), return_counts=True)
    return np.array(
        [
            (
                1 / np.median(counts[np.searchsorted(hashes, sketch)])
                if len(sketch)
                else 1.0
            )
            for sketch in sketches
        ]
    )


class _LabelEvidence:
    """Positive-class evidence for each embedding row: a smoothed log-count ratio over the texts it occurs in.

    Max pooling propagates gradients to only a few words per filter. With random initialization these are rarely
    informative and the network overfits, so the first embedding dimension is initialized with this evidence.
    """

    PRIOR_TEXTS = 16

    def __init__(
        self,
        net: ConvNet,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        weights: np.ndarray,
    ):
        self.net = net
        self.counts = np.zeros((2, len(net.table)), np.float32)
        words_per_class = np.ones(2)
        for words, label, weight in zip(texts, labels, weights):
            self.counts[label, net.rows(words).ravel()] += weight
            words_per_class[label] += weight * len(words)
        self.prior = (
            self.PRIOR_TEXTS * words_per_class[:, None] / words_per_class.sum()
        ).astype(np.float32)

    def start(self, rng: np.random.Generator) -> None:
        """Initialize the embeddings with the evidence and the narrowest filters to detect it at varying thresholds."""
        net = self.net
        is_frequent = self.counts.sum(0) > 2
        net.table[is_frequent] = (
            rng.standard_normal((is_frequent.sum(), net.shape.dimensions), np.float32)
            / 100
        )
        net.table[:, 0] = self._of(self.counts)
        is_narrowest = np.repeat(net.shape.widths, net.shape.filters) == min(
            net.shape.widths
        )
        net.filters[is_narrowest, 0] = 1
        net.offsets[is_narrowest] = -np.linspace(0, 3, is_narrowest.sum())
        output_weights = np.where(
            is_narrowest, 2 / is_narrowest.sum(), 0.05 / net.shape.peaks
        )
        net.weights[:] = [*np.repeat(output_weights, net.shape.peaks), 0, -4]

    @contextmanager
    def leaving_out(
        self, rows: np.ndarray, label: int, weight: float
    ) -> Iterator[None]:
        """Temporarily remove a text's own contribution to the evidence (leave-one-out) to avoid target leakage."""
        column = self.net.table[:, 0]
        counts = self.counts.take(rows, 1)
        contribution = self._of(counts)
        counts[label] -= weight
        contribution -= self._of(counts)
        column[rows] -= contribution
        yield
        column[rows] += contribution

    def _of(self, counts: np.ndarray) -> np.ndarray:
        negative, positive = 1 + counts / self.prior
        return np.maximum(np.log(positive / negative), 0) / (
            2 + len(self.net.shape.stem_bytes)
        )


class _AdaGrad:
    RATE, TABLE_RATE, FLOOR = 0.1, 0.03, 0.1

    def __init__(self, net: ConvNet):
        self.net = net
        param_names = ("filters", "offsets", "weights")
        self.squares = {
            name: np.full_like(getattr(net, name), self.FLOOR) for name in param_names
        }
        self.table_squares = np.full(len(net.table), self.FLOOR, np.float32)

    def step(self, rows: np.ndarray, label: int) -> None:
        net, n_words = self.net, rows.shape[1]
        pooled, window_starts = net.pool(rows)
        features = net.features(pooled, n_words)
        error = _sigmoid(net.weights @ features) - label
        gradients = {"weights": error * features}
        if n_words and abs(error) > 1e-3:
            # Axes: filter, top-k rank, word within the window, embedding dimension.
            activation_grad = (
                np.float32(error)
                * net.weights[:-2].reshape(pooled.shape)
                * (pooled > 0)
            )
            positions = window_starts[..., None] + np.arange(max(net.shape.widths))
            in_bounds = (positions < n_words)[..., None]
            window_rows = rows[:, np.minimum(positions, n_words - 1)]
            windows = (net.table[window_rows].sum(0) * in_bounds).reshape(
                *pooled.shape, -1
            )
            embedding_grad = (
                activation_grad[..., None] * net.filters[:, None]
            ).reshape(*positions.shape, -1) * in_bounds
            filter_grad = (activation_grad[..., None] * windows).sum(1) * net.in_use
            gradients |= {"filters": filter_grad, "offsets": activation_grad.sum(1)}
            has_grad = embedding_grad.any(-1)
            self._move(
                window_rows[:, has_grad].ravel(),
                np.tile(embedding_grad[has_grad], (len(rows), 1)),
            )
        for name, gradient in gradients.items():
            self.squares[name] += np.square(gradient)
            getattr(net, name)[...] -= (
                self.RATE * gradient / np.sqrt(self.squares[name])
            )

    def _move(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        np.add.at(self.table_squares, rows, np.square(gradients).sum(1))
        np.subtract.at(
            self.net.table,
            rows,
            self.TABLE_RATE * gradients / np.sqrt(self.table_squares[rows, None]),
        )
