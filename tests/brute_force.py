"""Single-machine reference implementations used to verify the distributed algorithms."""

from collections import Counter
from collections.abc import Collection, Mapping

import numpy as np
import pandas as pd


def reference_page_rank(
    nodes: Collection, weights: Mapping[tuple, int], iterations: int
) -> dict:
    """Compute weighted PageRank by power iteration from uniform scores, spreading dangling-node mass evenly."""
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one, counting ties as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in np.unique(labels)
    )
