"""NumPy kernels for the analog search. This module imports nothing else from the package."""

import numpy as np
import pandas as pd

# Distances are computed for this many pairs at a time, about 32 MB.
_MAX_PAIRS_PER_BATCH = 4_000_000


def to_matrix(curves: pd.Series) -> np.ndarray:
    """Stack a column of equal-length arrays into a matrix with one row per array."""
    return np.stack(curves.to_numpy())


def find_earlier_neighbors(
    queries: np.ndarray,
    query_days: np.ndarray,
    points: np.ndarray,
    point_days: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return the indices of each query's `k` nearest points from earlier days, padded with -1."""
    k = min(k, len(points))
    half_sq_norms = (points * points).sum(axis=1) / 2
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // len(points))
    neighbors = []
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        # Half the squared distance, minus a per-query constant that does not affect the ranking.
        scores = np.fmin(half_sq_norms - queries[batch] @ points.T, np.finfo(float).max)
        scores[point_days >= query_days[batch, None]] = np.inf
        top_idx = np.argpartition(scores, k - 1, axis=1)[:, :k]
        top_scores = np.take_along_axis(scores, top_idx, axis=1)
        top_idx[np.isposinf(top_scores)] = -1
        neighbors.append(
            np.take_along_axis(top_idx, top_scores.argsort(axis=1), axis=1)
        )
    return np.concatenate(neighbors)


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances from the queries to a small set of points."""
    return np.stack([((queries - point) ** 2).sum(axis=1) for point in points], axis=1)


def in_closest_part(curves: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """Return the curves with `cell` set to the `part` with the nearest centroid."""
    parts = parts.sort_values("part")
    nearest_idx = squared_distances(
        to_matrix(curves["curve"]), to_matrix(parts["curve"])
    ).argmin(axis=1)
    return curves.assign(cell=parts["part"].to_numpy()[nearest_idx])


def part_sums(curves: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
    """Return the count and element-wise sum of the curves assigned to each child of one cell."""
    groups = in_closest_part(curves, parts).groupby("cell")["curve"]
    sums = [
        (part, len(members), to_matrix(members).sum(axis=0)) for part, members in groups
    ]
    return pd.DataFrame(sums, columns=["part", "size", "total"]).assign(
        cell=parts["cell"].iloc[0]
    )


def parts_to_visit(
    targets: pd.DataFrame, parts: pd.DataFrame, most: int
) -> pd.DataFrame:
    """Select each target's `most` nearest child cells within `margin` that have an earlier day."""
    centroids = to_matrix(parts["curve"])
    sq_dists = squared_distances(to_matrix(targets["curve"]), centroids)
    # The hyperplane midway between a cell's centroid and the nearest one gives a distance lower bound.
    centroid_dists = np.sqrt(squared_distances(centroids, centroids))[
        sq_dists.argmin(axis=1)
    ]
    boundary_dists = (sq_dists - sq_dists.min(axis=1, keepdims=True)) / np.maximum(
        2 * centroid_dists, 1e-12
    )
    is_eligible = parts["day"].to_numpy() < targets[["day"]].to_numpy()
    is_eligible &= ~(boundary_dists > targets[["margin"]].to_numpy())
    ranks = np.lexsort((sq_dists, ~is_eligible)).argsort(axis=1)
    target_idx, part_idx = np.nonzero(is_eligible & (ranks < most))
    distances = np.sqrt(sq_dists[target_idx, part_idx])
    return targets.iloc[target_idx].assign(
        cell=parts["part"].to_numpy()[part_idx], distance=distances
    )


def best_matches(
    targets: pd.DataFrame, candidates: pd.DataFrame, k: int
) -> pd.DataFrame:
    """Return up to `k` nearest candidates from earlier days per target, with exact distances."""
    target_curves = to_matrix(targets["curve"])
    candidate_curves = to_matrix(candidates["curve"])
    target_days = targets["day"].to_numpy()
    candidate_days = candidates["day"].to_numpy()
    neighbors = find_earlier_neighbors(
        target_curves, target_days, candidate_curves, candidate_days, k
    )
    target_idx = np.nonzero(neighbors >= 0)[0]
    candidate_idx = neighbors[neighbors >= 0]
    return pd.DataFrame(
        {
            "ciudad": targets["ciudad"].to_numpy()[target_idx],
            "day": target_days[target_idx],
            "analog_ciudad": candidates["ciudad"].to_numpy()[candidate_idx],
            "analog_day": candidate_days[candidate_idx],
            "distance": np.linalg.norm(
                target_curves[target_idx] - candidate_curves[candidate_idx], axis=1
            ),
        }
    )
