"""A fastText-style NumPy softmax classifier on hashed words and subwords (Joulin et al., 2017)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    RangeHasher,
    combine_hashes,
    mix64,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)
from tallyhouse.llm.texts import Texts, distinct

NUM_BUCKETS = 1 << 19
EMBEDDING_DIM = 8
NGRAM_LENGTHS = (3, 4, 5)
# Weight a repeated bigram about as much as a word and its n-grams, which would otherwise dominate.
REPEAT_WEIGHT = 12

_EMBEDDING_RATE = 50

# A document's distinct feature buckets and their relative frequencies.
FeatureBag = tuple[np.ndarray, np.ndarray]


class HashedFeatures:
    """Hashed features for a block of texts.

    Each word contributes a unigram, its character n-grams (including both word boundaries), and a
    bigram with the preceding word. Bigrams already seen in the same text all map to one feature, so
    the average captures repetition. Features are case-sensitive.
    """

    def __init__(self, texts: pa.Array) -> None:
        words = Texts.of(texts).words()
        self._owners = counts_to_segment_ids(words.counts)
        self._offsets = words.offsets
        vocab, self._spelling = distinct(words.to_arrow())

        vocab_text = b" ".join([b"", *vocab.to_pylist(), b""]).decode(errors="replace")
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
        space_offsets = np.flatnonzero(code_points == ord(" "))
        hash_range = RangeHasher(mix64(code_points))
        vocab_hashes = hash_range(space_offsets[:-1] + 1, space_offsets[1:])
        feature_hashes = [mix64(vocab_hashes)]
        vocab_ids = [np.arange(len(vocab_hashes))]
        for length in NGRAM_LENGTHS:
            counts = np.maximum(np.diff(space_offsets) + 2 - length, 0)
            starts = concat_ranges(space_offsets[:-1], counts)
            feature_hashes.append(hash_range(starts, starts + length))
            vocab_ids.append(counts_to_segment_ids(counts))
        self._subwords = _hashes_to_buckets(np.concatenate(feature_hashes))
        self._subword_spelling = np.concatenate(vocab_ids)
        self._subword_counts = np.bincount(self._subword_spelling)

        word_hashes = vocab_hashes[self._spelling]
        prev_hashes = np.roll(word_hashes, 1)
        prev_hashes[words.offsets[:-1][words.counts > 0]] = 0
        bigram_hashes = combine_hashes(prev_hashes, word_hashes)
        _, bigram_ids = distinct(combine_hashes(bigram_hashes, self._owners))
        is_new = np.diff(np.maximum.accumulate(bigram_ids), prepend=-1) > 0
        self._pairs = _hashes_to_buckets(bigram_hashes) * is_new
        self._pair_counts = np.where(is_new, 1, REPEAT_WEIGHT)

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average ``bucket_values`` over each text's features, returning 0 for texts with none."""
        n_texts = len(self._offsets) - 1
        vocab_sums = np.bincount(self._subword_spelling, bucket_values[self._subwords])
        sums = (
            vocab_sums[self._spelling] + bucket_values[self._pairs] * self._pair_counts
        )
        counts = self._subword_counts[self._spelling] + self._pair_counts
        sums, counts = (
            np.bincount(self._owners, per_word, n_texts) for per_word in (sums, counts)
        )
        return sums / np.maximum(counts, 1)

    def bags(self) -> list[FeatureBag]:
        subwords = self._subwords[self._subword_spelling.argsort()]
        subword_offsets = counts_to_offsets(self._subword_counts)
        bags = []
        for start, end in zip(self._offsets, self._offsets[1:]):
            vocab_ids = self._spelling[start:end]
            features = subwords[
                concat_ranges(
                    subword_offsets[vocab_ids], self._subword_counts[vocab_ids]
                )
            ]
            bigrams = self._pairs[start:end].repeat(self._pair_counts[start:end])
            buckets, counts = np.unique_counts(np.append(features, bigrams))
            bags.append(
                (buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32))
            )
        return bags


def _hashes_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (NUM_BUCKETS - 1)


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, plus a linear layer that maps the mean embedding to logits."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls,
        bags: list[FeatureBag],
        labels: list[int],
        n_steps: int,
        learning_rate: float,
        n_classes: int = 2,
    ) -> "SubwordModel":
        """Train with SGD for ``n_steps``, decaying the learning rate linearly to zero.

        Embeddings use a higher learning rate because each gets only a small share of the gradient.
        """
        rng = np.random.default_rng(0)
        embeddings = np.zeros((NUM_BUCKETS, EMBEDDING_DIM), np.float32)
        weights = rng.normal(
            0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, n_classes)
        ).astype(np.float32)
        biases = np.log(np.bincount(labels, minlength=n_classes) + 1, dtype=np.float32)
        for step in range(n_steps if bags else 0):
            if step % len(bags) == 0:
                shuffled_indices = rng.permutation(len(bags))
            example_index = shuffled_indices[step % len(bags)]
            buckets, frequencies = bags[example_index]
            bag_embeddings = embeddings.take(buckets, axis=0)
            hidden = frequencies @ bag_embeddings
            grad = _softmax(hidden @ weights + biases)
            grad[labels[example_index]] -= 1
            grad *= learning_rate * (1 - step / n_steps)
            embeddings[buckets] = bag_embeddings - np.outer(
                frequencies, _EMBEDDING_RATE * weights @ grad
            )
            weights -= np.outer(hidden, grad)
            biases -= grad
        return cls(embeddings, weights, biases)

    def scorer(self) -> "Scorer":
        return Scorer(
            np.ascontiguousarray((self.vectors @ self.weights).T), self.biases
        )


@dataclass(frozen=True)
class Scorer:
    """Inference model with precomputed per-bucket logits, which works because averaging is linear."""

    logits: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row per text."""
        features = HashedFeatures(texts)
        return _softmax(
            np.column_stack(
                [features.means(class_logits) for class_logits in self.logits]
            )
            + self.biases
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
