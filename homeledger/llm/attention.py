"""Multiple instance learning classifier with gated attention.

Implements Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018). The model encodes
each instance, assigns it a gated attention weight within its bag, and scores the weighted mean of the encodings.
Labels are provided per bag; the model learns which instances matter.

Each instance consists of numeric features and a list of hashed terms. Each term has a learned embedding, and the
encoder takes the numeric features and the mean term embedding as input.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from homeledger.llm.words import counts_to_group_indices, counts_to_offsets

ENCODING_SIZE, ATTENTION_SIZE = 16, 8
TERM_BITS, EMBEDDING_SIZE = 14, 4
STEPS = 500
BAGS_PER_STEP = 64
LEARNING_RATE = 0.03
# L2 regularization strength relative to the loss summed over all bags, so its effect shrinks with more bags.
PRIOR_STRENGTH = 2.0


class Bags(NamedTuple):
    """A batch of bags, with one matrix row per instance and each bag's instance count (at least one) in ``sizes``.

    ``terms`` concatenates the terms of all instances, and ``term_counts`` holds the number of terms per instance.
    """

    instances: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    term_counts: np.ndarray

    def each(self) -> list["Bags"]:
        split_indices = counts_to_offsets(self.sizes)[1:-1]
        terms = np.split(self.terms, counts_to_offsets(self.term_counts)[split_indices])
        instances = np.split(self.instances, split_indices)
        term_counts = np.split(self.term_counts, split_indices)
        return list(map(Bags, instances, self.sizes[:, None], terms, term_counts))

    @classmethod
    def joined(cls, batches: Iterable["Bags"]) -> "Bags":
        return cls(*map(np.concatenate, zip(*batches)))


class Activations(NamedTuple):
    embedded: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Model weights by name, plus the feature mean and standard deviation (``spread``) used for standardization."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, seed: int = 0) -> "GatedAttention":
        """Minimize cross-entropy with Adam. With no training bags, the model always predicts 0.5."""
        rng = np.random.default_rng(seed)
        num_features = bags.instances.shape[1]
        shapes = {
            "encoder": (num_features, ENCODING_SIZE),
            "term_encoder": (EMBEDDING_SIZE, ENCODING_SIZE),
            "content": (ENCODING_SIZE, ATTENTION_SIZE),
            "gate": (ENCODING_SIZE, ATTENTION_SIZE),
            "attention": (ATTENTION_SIZE,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            "encoder_bias": np.zeros(ENCODING_SIZE),
            "head": np.zeros(ENCODING_SIZE),
            "head_bias": np.zeros(1),
        }
        weights["embedding"] = np.zeros((EMBEDDING_SIZE, 2**TERM_BITS))
        if not len(labels):
            return cls(weights, np.zeros(num_features), np.ones(num_features))

        model = cls(
            weights,
            bags.instances.mean(0, np.float64),
            bags.instances.std(0, np.float64) + 0.01,
        )
        moment1 = dict.fromkeys(weights, 0.0)
        moment2 = dict.fromkeys(weights, 0.0)
        bag_list = bags.each()
        for step in range(1, STEPS + 1):
            batch_idx = rng.integers(len(labels), size=BAGS_PER_STEP)
            step_size = (
                LEARNING_RATE
                * (1 - (step - 1) / STEPS)
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, grad in model.gradients(
                Bags.joined(bag_list[i] for i in batch_idx), labels[batch_idx]
            ).items():
                grad = grad + PRIOR_STRENGTH / len(labels) * weights[name]
                moment1[name], moment2[name] = (
                    0.9 * moment1[name] + 0.1 * grad,
                    0.999 * moment2[name] + 0.001 * grad**2,
                )
                weights[name] -= (
                    step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-8)
                )
        return model

    def apply(self, bags: Bags) -> Activations:
        """Run the forward pass, returning bag scores in [0, 1], attention weights and intermediate activations."""
        weights = self.weights
        offsets = counts_to_offsets(bags.sizes)[:-1]
        embedded = self._embedded(bags)
        projected = (
            self._standardised(bags) @ weights["encoder"]
            + embedded @ weights["term_encoder"]
        )
        encoded = np.tanh(projected + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = _sigmoid(encoded @ weights["gate"])
        attention_logits = (content * gate) @ weights["attention"]
        attention = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, offsets).repeat(bags.sizes)
        )
        attention /= np.add.reduceat(attention, offsets).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, offsets)
        scores = _sigmoid(pooled @ weights["head"] + weights["head_bias"])
        return Activations(embedded, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights, (bag_idx, _) = self.weights, counts_to_group_indices(bags.sizes)
        embedded, encoded, content, gate, attention, pooled, scores = self.apply(bags)
        d_logits = (scores - labels) / len(labels)
        d_pooled = np.outer(d_logits[bag_idx], weights["head"])
        d_attention_logits = attention * ((encoded - pooled[bag_idx]) * d_pooled).sum(1)
        d_gated = np.outer(d_attention_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = (
            attention[:, None] * d_pooled
            + d_content @ weights["content"].T
            + d_gate @ weights["gate"].T
        )
        d_projected = d_encoded * (1 - encoded**2)
        d_terms = (
            weights["term_encoder"] @ d_projected.T / np.maximum(bags.term_counts, 1)
        )
        terms = bags.terms.astype(np.intp)
        return {
            "embedding": np.stack(
                [
                    np.bincount(terms, row.repeat(bags.term_counts), 2**TERM_BITS)
                    for row in d_terms
                ]
            ),
            "term_encoder": embedded.T @ d_projected,
            "encoder": self._standardised(bags).T @ d_projected,
            "encoder_bias": d_projected.sum(0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_attention_logits,
            "head": pooled.T @ d_logits,
            "head_bias": d_logits.sum(keepdims=True),
        }

    def _embedded(self, bags: Bags) -> np.ndarray:
        has_terms = bags.term_counts > 0
        terms = bags.terms.astype(np.intp)
        offsets = counts_to_offsets(bags.term_counts)[:-1][has_terms]
        sums = np.zeros((EMBEDDING_SIZE, len(has_terms)))
        sums[:, has_terms] = [
            np.add.reduceat(row[terms], offsets) for row in self.weights["embedding"]
        ]
        return (sums / np.maximum(bags.term_counts, 1)).T

    def _standardised(self, bags: Bags) -> np.ndarray:
        return (bags.instances - self.mean) / self.spread


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
