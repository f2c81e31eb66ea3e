"""A convolutional text classifier (Kim 2014, "Convolutional Neural Networks for Sentence
Classification") on hashed word embeddings.

Filters of several widths are convolved over the full text, followed by global max pooling.
As a result, an abusive phrase has the same weight in a long text as in a short one.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierfill.llm.buffers import (
    SpanHasher,
    TextBuffer,
    iter_word_aligned_slices,
    byte_lookup_table,
)

_WORD_BYTES = byte_lookup_table(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
# A word vector is the sum of four embedding rows. Two hash the full word, so a single collision
# cannot make two words identical. The others hash its prefixes, which inflected forms share.
_STEM_BYTES = (4, 6)
_ROWS_PER_WORD = 2 + len(_STEM_BYTES)
_PADDING_INDEX = 0
_WORDS_AT_ONCE = 2**14
# Cap the steps for tiny training sets: they converge quickly, and their texts may be long.
_MAX_STEPS_PER_TEXT = 5
# Prior odds against an embedding row being a high-confidence or a likely positive-class marker.
_SURE_MARKER_ODDS, _LIKELY_MARKER_ODDS = 3000, 200


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters."""

    buckets: int = 2**20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    least_steps: int = 200
    batch_size: int = 32
    learning_rate: float = 0.1
    seed: int = 0


def hash_words(texts: pa.Array, buckets: int) -> Iterator[np.ndarray]:
    """Yield one array per text, containing the embedding indices of each word."""
    for _, chunks in groupby(_hash_words_chunked(texts, buckets), key=itemgetter(0)):
        yield np.concatenate([words for _, words in chunks])


def _hash_words_chunked(
    texts: pa.Array, buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Like :func:`hash_words`, but include row numbers and yield long texts in chunks."""
    for first_row, raw in iter_word_aligned_slices(texts):
        lowered = pc.utf8_lower(raw.as_strings())
        chunk = TextBuffer.of(
            pc.replace_substring_regex(lowered, _NON_ASCII_SEPARATOR, " ")
        )
        starts, ends = chunk.runs(_WORD_BYTES.take(chunk.data))
        hasher = SpanHasher(chunk.data)
        word_hashes = hasher(starts, ends).view(np.uint32).reshape(-1, 2)
        stem_hashes = (
            hasher(starts, np.minimum(ends, starts + size)) >> size
            for size in _STEM_BYTES
        )
        hashes = np.column_stack(
            [word_hashes, *(stem.astype(np.uint32) for stem in stem_hashes)]
        )
        indices = 1 + hashes % (buckets - 1)
        yield from enumerate(
            np.split(indices, np.searchsorted(starts, chunk.bounds[1:-1])), first_row
        )


@dataclass
class TextCNN:
    """Embeddings, filters of shape ``[filter, word, dimension]``, and a logistic output layer."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive-class probability. Long texts are pooled in chunks."""
        num_filters, width, _ = self.filters.shape
        pooled = np.zeros((len(texts), num_filters), np.float32)
        carryover = []
        chunks = chain(_hash_words_chunked(texts, len(self.embeddings)), [(None, None)])
        for (row, words), (next_row, _) in pairwise(chunks):
            words = np.concatenate([*carryover, words])
            # Defer windows that cross a chunk boundary to the next chunk.
            num_windows = (
                max(len(words) - width + 1, 0) if row == next_row else len(words)
            )
            pooled[row] = np.maximum(pooled[row], self.pool(words, num_windows)[0])
            carryover = [words[num_windows:]]
        return self.probability(pooled)

    def pool(
        self, words: np.ndarray, num_windows: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation in one text, and that window's start index.

        A window starts at every word, or only at the first ``num_windows`` words if given.
        """
        num_windows = len(words) if num_windows is None else num_windows
        num_filters, width, _ = self.filters.shape
        pooled = np.zeros(num_filters, np.float32)
        positions = np.zeros(num_filters, np.int64)
        for start in range(0, num_windows, _WORDS_AT_ONCE):
            size = min(_WORDS_AT_ONCE, num_windows - start)
            vectors = self.vectors(
                _pad_words(words[start : start + size + width - 1], width)
            )
            windows = np.hstack(
                [vectors[offset : offset + size] for offset in range(width)]
            )
            activations = self.filters.reshape(num_filters, -1) @ windows.T
            max_indices = activations.argmax(axis=1)
            max_activations = (
                activations[np.arange(num_filters), max_indices] + self.filter_bias
            )
            positions = np.where(
                max_activations > pooled, start + max_indices, positions
            )
            pooled = np.maximum(pooled, max_activations)
        return pooled, positions

    def vectors(self, words: np.ndarray) -> np.ndarray:
        """Return word vectors by summing the embeddings indexed by the last axis of ``words``."""
        return self.embeddings.take(np.moveaxis(words, -1, 0), axis=0).sum(axis=0)

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        """Apply the logistic output layer to a batch of pooled activations."""
        logits = (pooled * self.output).sum(axis=1, dtype=np.float64) + self.output_bias
        return _sigmoid(logits)


def train(
    texts: pa.Array | pa.ChunkedArray,
    labels: np.ndarray,
    config: NetworkConfig = NetworkConfig(),
) -> TextCNN:
    """Train all layers to minimize logistic loss, using backpropagation and mini-batch Adagrad.

    Hashed words use several times the memory of the raw text, so batches are hashed on demand.
    """
    rng = np.random.default_rng(config.seed)

    def hash_batch(rows: Iterable[int]) -> Iterator[np.ndarray]:
        return hash_words(
            pa.array([texts[row] for row in rows], texts.type), config.buckets
        )

    batches = np.array_split(np.arange(len(texts)), 1 + len(texts) // config.batch_size)
    all_examples = chain.from_iterable(map(hash_batch, batches))
    network = _initialize_network(all_examples, labels, config, rng)
    if not len(texts):
        return network
    filter_mask = network.filters != 0
    # Use one Adagrad accumulator per embedding row, and one per weight in the other layers.
    # Embeddings start with smaller steps so that rare words do not overfit individual texts.
    accumulators = {
        name: (
            np.full((len(layer), 1), 1e-3, np.float32)
            if name == "embeddings"
            else np.full_like(layer, 1e-4)
        )
        for name, layer in vars(network).items()
    }
    steps = max(config.least_steps, config.epochs * len(texts) // config.batch_size)
    for _ in range(min(steps, _MAX_STEPS_PER_TEXT * len(texts))):
        batch = rng.integers(len(texts), size=min(config.batch_size, len(texts)))
        rows, gradients = compute_gradients(
            network, list(hash_batch(batch)), labels[batch]
        )
        gradients.filters *= filter_mask
        for name, gradient in vars(gradients).items():
            index, reduce_axis = (
                (rows, 1) if name == "embeddings" else (slice(None), ())
            )
            accumulators[name][index] += np.mean(
                gradient**2, axis=reduce_axis, keepdims=True
            )
            step = config.learning_rate * gradient / np.sqrt(accumulators[name][index])
            getattr(network, name)[index] -= step
    return network


def compute_gradients(
    network: TextCNN, examples: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, TextCNN]:
    """Return the embedding rows to update and the gradients of the batch's mean loss.

    Gradients flow only through the window selected by max pooling, one per text and filter.
    """
    width = network.filters.shape[1]
    pooled, positions = map(np.array, zip(*map(network.pool, examples)))
    spans = positions[..., None] + np.arange(width)
    windows = np.array(
        [_pad_words(words, width)[span] for words, span in zip(examples, spans)]
    )
    grad_logits = ((network.probability(pooled) - labels) / len(labels)).astype(
        np.float32
    )
    grad_conv = grad_logits[:, None] * network.output * (pooled > 0)
    grad_words = grad_conv[..., None, None] * network.filters
    rows, inverse_indices = np.unique(windows, return_inverse=True)
    grad_embeddings = np.zeros((len(rows), network.embeddings.shape[1]), np.float32)
    np.add.at(
        grad_embeddings,
        inverse_indices.reshape(windows.shape),
        grad_words[..., None, :],
    )
    grad_embeddings[rows == _PADDING_INDEX] = 0
    return rows, TextCNN(
        embeddings=grad_embeddings,
        filters=np.einsum("tf,tfwd->fwd", grad_conv, network.vectors(windows)),
        filter_bias=grad_conv.sum(axis=0),
        output=grad_logits @ pooled,
        output_bias=grad_logits.sum(keepdims=True),
    )


def _pad_words(words: np.ndarray, pad_length: int) -> np.ndarray:
    return np.concatenate(
        [words, np.full((pad_length, _ROWS_PER_WORD), _PADDING_INDEX, words.dtype)]
    )


def _initialize_network(
    examples: Iterable[np.ndarray],
    labels: np.ndarray,
    config: NetworkConfig,
    rng: np.random.Generator,
) -> TextCNN:
    """Initialize random filters, biasing some toward markers (words that predict label 1).

    Max pooling propagates gradients only to the top-scoring windows, which under random
    initialization rarely contain the few predictive words of a long text. The first embedding
    dimension is therefore seeded with high-confidence markers, and every second filter gives it
    extra weight. A single maximum cannot distinguish one marker from many, so likely markers are
    also assigned round-robin to the remaining dimensions, each with a dedicated filter.
    """
    log_ratios = _marker_log_likelihood_ratios(examples, labels, config.buckets)
    embeddings = np.zeros((config.buckets, config.dimensions), np.float32)
    embeddings[:, 0] = _sigmoid(log_ratios - math.log(_SURE_MARKER_ODDS))
    widths = np.repeat(config.widths, config.filters_per_width)
    filters = rng.normal(0, 0.1, (len(widths), max(config.widths), config.dimensions))
    filters[::2, :, 0] += 0.5
    output = rng.normal(0, 0.1, len(widths))
    output[::2] = 0.3
    marker_dims = range(1, min(config.dimensions, len(widths)))
    for dim in marker_dims:
        rows = slice(dim - 1, None, len(marker_dims))
        embeddings[rows, dim] = _sigmoid(
            log_ratios[rows] - math.log(_LIKELY_MARKER_ODDS)
        )
        filters[dim, :, 0] *= 0.1
        filters[dim, 0, dim] += 1
        output[dim] = 1
    filters *= (np.arange(max(config.widths)) < widths[:, None])[..., None]
    layers = (filters, np.full(len(widths), 0.01), output, np.array([-3.0]))
    return TextCNN(embeddings, *(layer.astype(np.float32) for layer in layers))


def _marker_log_likelihood_ratios(
    examples: Iterable[np.ndarray], labels: np.ndarray, buckets: int
) -> np.ndarray:
    """Return the log-likelihood ratio that each embedding row is a positive-class marker.

    Ratios are computed from document frequencies, assuming that 90% of texts containing a marker
    are positive. Rows that occur in no positive text get ``-inf``.
    """
    doc_frequencies = np.zeros((2, buckets), np.float32)
    for words, label in zip(examples, labels):
        doc_frequencies[label, np.unique(words)] += 1
    base_rates = (doc_frequencies.sum(axis=1) + 1) / (doc_frequencies.sum() + 2)
    log_ratios = np.log(np.float32([0.1, 0.9]) / base_rates) @ doc_frequencies
    return np.where(doc_frequencies[1] > 0, log_ratios, -np.inf)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
