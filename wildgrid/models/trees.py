"""Vectorised scoring and exact Shapley values for Spark ML trees over Arrow batches.

Spark ML scores one boxed vector at a time and provides no feature attributions. Here each leaf is
represented by the feature ranges it matches, so scoring a batch of pixels takes a few lookups.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from itertools import batched

import numpy as np
from pyspark.ml.classification import GBTClassificationModel

# Each tree's leaves are stored as a bitmask, one bit per leaf, spanning as many words as needed.
WORD_BITS = 64
ROWS_PER_BATCH = 4096

# Every node has a training "weight". Leaves have "log_odds"; splits have "feature", "left", "right"
# and the condition for the left branch: values up to a "threshold", or the listed "categories".
Node = dict


def export_trees(
    model: GBTClassificationModel, categorical_indices: Collection[int] = ()
) -> list[Node]:
    """Export a fitted classifier's trees as nested dictionaries, with leaf values in log odds."""

    def export_node(node, scale: float) -> Node:
        if node.numDescendants() == 0:
            return {
                "weight": node.impurityStats().count(),
                "log_odds": scale * node.prediction(),
            }
        split = node.split()
        condition = {"feature": split.featureIndex()}
        if condition["feature"] in categorical_indices:
            condition["categories"] = [int(code) for code in split.leftCategories()]
        else:
            condition["threshold"] = split.threshold()
        left = export_node(node.leftChild(), scale)
        right = export_node(node.rightChild(), scale)
        return {
            "weight": left["weight"] + right["weight"],
            **condition,
            "left": left,
            "right": right,
        }

    # Spark ML's margin is half the log odds.
    return [
        export_node(tree._java_obj.rootNode(), 2 * weight)
        for tree, weight in zip(model.trees, model.treeWeights)
    ]


def _iter_splits(node: Node) -> Iterator[Node]:
    if "feature" in node:
        yield node
        yield from _iter_splits(node["left"])
        yield from _iter_splits(node["right"])


class LeafTable:
    """A lookup table of an ensemble's leaves, indexed by the feature bins its splits define."""

    def __init__(self, trees: Sequence[Node], feature_count: int):
        split_points = [set() for _ in range(feature_count)]
        for split in (split for tree in trees for split in _iter_splits(tree)):
            if "threshold" in split:
                split_points[split["feature"]].add(split["threshold"])
            else:
                split_points[split["feature"]].update(
                    range(max(split["categories"]) + 1)
                )
        self.bin_tops = [np.array([*sorted(values), np.inf]) for values in split_points]

        all_bins = [np.ones(len(edges), bool) for edges in self.bin_tops]
        leaves_by_tree = (
            self._leaves(tree, all_bins, np.ones(feature_count)) for tree in trees
        )
        leaves_by_word = [
            group for leaves in leaves_by_tree for group in batched(leaves, WORD_BITS)
        ]
        self.bits_used = max(map(len, leaves_by_word))
        # The last value stays 0 as a sentinel for rows that reach none of a word's leaves.
        self.values = np.zeros((len(leaves_by_word), WORD_BITS + 1))
        self.shares = np.zeros((*self.values.shape, feature_count))
        self.admitted = [
            np.zeros((len(edges), len(leaves_by_word)), np.uint64)
            for edges in self.bin_tops
        ]
        for word, leaves in enumerate(leaves_by_word):
            for leaf, (value, bin_masks, fractions) in enumerate(leaves):
                self.values[word, leaf], self.shares[word, leaf] = value, fractions
                for leaf_masks, bin_mask in zip(self.admitted, bin_masks):
                    leaf_masks[bin_mask, word] |= np.uint64(1 << leaf)

    def _leaves(
        self, node: Node, bin_masks: list[np.ndarray], fractions: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each leaf's value with its per-feature bin masks and training weight fractions."""
        if "feature" not in node:
            yield node["log_odds"], bin_masks, fractions
            return
        feature = node["feature"]
        edges = self.bin_tops[feature]
        is_numeric = "threshold" in node
        left_mask = (
            edges <= node["threshold"]
            if is_numeric
            else np.isin(edges, node["categories"])
        )
        for child, branch_mask in (
            (node["left"], left_mask),
            (node["right"], ~left_mask),
        ):
            child_masks = list(bin_masks)
            child_fractions = fractions.copy()
            child_masks[feature] = bin_masks[feature] & branch_mask
            child_fractions[feature] *= child["weight"] / node["weight"]
            yield from self._leaves(child, child_masks, child_fractions)

    def _admitting_leaves(
        self, features: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, list]]:
        """Yield each batch's row slice and, per feature, bitmasks of each row's matching leaves."""
        for start in range(0, len(features[0]), ROWS_PER_BATCH):
            batch = slice(start, start + ROWS_PER_BATCH)
            yield batch, [
                leaf_masks.take(np.searchsorted(edges, values[batch]), axis=0)
                for leaf_masks, edges, values in zip(
                    self.admitted, self.bin_tops, features
                )
            ]

    def log_odds(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute each row's raw ensemble score. Expects one array per feature, with no NaNs."""
        scores = np.empty(len(features[0]))
        word_offsets = np.arange(0, self.values.size, self.values.shape[1])
        for batch, (reached_mask, *other_masks) in self._admitting_leaves(features):
            for mask in other_masks:
                reached_mask &= mask
            leaf_indices = word_offsets + np.bitwise_count(reached_mask - np.uint64(1))
            scores[batch] = self.values.take(leaf_indices).sum(axis=1)
        return scores

    @property
    def base_value(self) -> float:
        """The expected raw score over the weighted training rows."""
        return float((self.values * self.shares.prod(axis=2)).sum())

    def shapley_values(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute exact feature contributions to each row's raw score (Lundberg et al., 2020).

        A leaf's contributions depend only on which of the row's features satisfy its conditions,
        so they are precomputed for every such match pattern and then looked up.
        """
        n_features = len(features)
        subsets = np.arange(1 << n_features)
        in_subset = (subsets[:, None] >> np.arange(n_features)) & 1 == 1
        # Axes: word, leaf, known feature subset. The rest are marginalised by training weight.
        leaf_probabilities = np.where(in_subset, 1, self.shares[..., None, :]).prod(
            axis=3
        )
        payoff = self.values[..., None] * leaf_probabilities
        shap_by_pattern = np.empty((*payoff.shape, n_features))
        for feature in range(n_features):
            coalitions = subsets[~in_subset[:, feature]]
            weights = [
                1 / (n_features * math.comb(n_features - 1, in_subset[s].sum()))
                for s in coalitions
            ]
            coalition_in_pattern = (coalitions[:, None] & subsets) == coalitions[
                :, None
            ]
            weighted_payoff = (
                payoff[..., coalitions | 1 << feature] * weights
            ) @ coalition_in_pattern
            shap_by_pattern[..., feature] = weighted_payoff * (
                in_subset[:, feature] - self.shares[..., [feature]]
            )

        shap_values = np.zeros((len(features[0]), n_features))
        word_indices = np.arange(len(self.values))
        for batch, leaf_masks in self._admitting_leaves(features):
            for leaf in range(self.bits_used):
                pattern = sum(
                    (mask >> leaf & 1) << bit for bit, mask in enumerate(leaf_masks)
                )
                shap_values[batch] += shap_by_pattern[word_indices, leaf, pattern].sum(
                    axis=1
                )
        return shap_values
