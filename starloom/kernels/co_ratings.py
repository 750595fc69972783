"""Compute one tile of the item-by-user rating matrix multiplied by its transpose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def compute_co_rating_similarities(tile: pa.Table, n: int, decimals: int) -> pa.Table:
    """Compute ``n_common`` and ``cosine`` for each ``item`` in the tile and each top-``n`` candidate ``neighbour``.

    Each input row holds one user's ratings, divided by the item norms, for the tile's items (``own_*``) and for any
    items (``other_*``). Cosines are compared after rounding to ``decimals`` places. If ``slack`` columns are present,
    the product of two items' slack is an upper bound on what users outside the tile can add to their cosine. Items
    not flagged as ``whole`` keep all their neighbours, so their partial sums can be aggregated across tiles.
    """
    flat = {
        name: pc.list_flatten(tile[name]).to_numpy()
        for name in tile.column_names
        if name != "tile"
    }
    own_idx, other_idx = _product_term_indices(
        *(
            pc.list_value_length(tile[name]).to_numpy()
            for name in ("own_number", "other_number")
        )
    )

    pair_keys = (
        flat["own_number"][own_idx].astype(np.int64) << 32
        | flat["other_number"][other_idx]
    )
    order = np.argsort(pair_keys)
    starts, n_common = _find_runs(pair_keys[order])
    cosine = np.add.reduceat(
        (flat["own_share"][own_idx] * flat["other_share"][other_idx])[order], starts
    )
    own_idx = own_idx[order[starts]]
    other_idx = other_idx[order[starts]]
    item = flat["own_number"][own_idx]
    neighbour = flat["other_number"][other_idx]

    def to_distance(cosines: np.ndarray) -> np.ndarray:
        return 10**decimals - np.rint(cosines * 10**decimals).astype(np.int64)

    lower_bound = np.where(item == neighbour, 0, cosine)
    slack = (
        flat["own_slack"][own_idx] * flat["other_slack"][other_idx]
        if "own_slack" in flat
        else 0
    )
    nearest_idx, cutoff = _find_nearest_neighbours(item, to_distance(lower_bound), n)
    keep_mask = ~flat["own_whole"][own_idx] | (
        (slack > 0) & (to_distance(lower_bound + slack) <= cutoff + 1)
    )
    keep_mask[nearest_idx] = True
    keep_mask &= item != neighbour
    return pa.table(
        {"item": item, "neighbour": neighbour, "n_common": n_common, "cosine": cosine}
    ).filter(keep_mask)


def _product_term_indices(
    n_own: np.ndarray, n_other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each product term's two factors in the flattened lists."""
    repeats = n_other.repeat(n_own)
    own_idx = np.arange(len(repeats)).repeat(repeats)
    return own_idx, np.arange(len(own_idx)) + (
        n_other.cumsum().repeat(n_own) - repeats.cumsum()
    ).repeat(repeats)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal non-negative values."""
    starts = np.flatnonzero(np.diff(values, prepend=-1))
    return starts, np.diff(starts, append=len(values))


def _find_nearest_neighbours(
    item: np.ndarray, distance: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each item's ``n`` smallest distances, and the largest of those as a per-element cutoff.

    ``item`` must be sorted and distances must be below 2**32. Ties are broken by lowest index.
    """
    keys = item.astype(np.int64) << 32 | distance
    starts, lengths = _find_runs(item)
    cutoff = np.sort(keys)[starts + np.minimum(lengths, n) - 1].repeat(lengths)
    indices = np.flatnonzero(keys <= cutoff)
    indices = indices[np.argsort(keys[indices], kind="stable")]
    return indices[
        np.arange(len(indices)) - np.searchsorted(item[indices], item[indices]) < n
    ], cutoff & (2**32 - 1)
