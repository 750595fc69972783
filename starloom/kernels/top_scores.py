"""Top-N inner product search for a batch of query vectors against one shard of catalog vectors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.kernels.arrays import to_matrix

# Maximum tile size for scoring (queries by catalog vectors).
TILE_QUERIES = 512
TILE_VECTORS = 2_048

# Rounding error can make a single-precision dot product exceed the product of the two norms by this factor.
ROUNDING_MARGIN = 1 + 1e-5


class TopNScanner:
    """Find each query's top ``n`` matches in a table of ``id`` and ``features``, breaking ties by smallest id.

    Vectors are scored in descending norm order. A query terminates early once no remaining vector can reach its top
    ``n``, even at a cosine of ``max_cosine``. If ``decimals`` is set, scores are rounded before comparison.
    """

    def __init__(
        self,
        shard: pa.Table,
        n: int,
        decimals: int | None = None,
        max_cosine: float = 1.0,
    ):
        shard = shard.sort_by("id")
        vectors = to_matrix(shard["features"])
        norms = np.linalg.norm(vectors, axis=1)
        self._ids = shard["id"].combine_chunks()
        self._id_at_place = np.argsort(-norms, kind="stable")
        self._place_of_id = np.argsort(self._id_at_place)
        self._vectors, self._lengths = (
            vectors[self._id_at_place],
            norms[self._id_at_place],
        )
        self._n = n
        self._decimals = decimals
        self._max_cosine = max_cosine

    def add_matches(self, queries: pa.Table) -> pa.Table:
        """Replace ``excluded`` with ``matches``: each query's top non-excluded (id, score) pairs, best first."""
        chunks = [
            self._matches(queries.slice(i, TILE_QUERIES))
            for i in range(0, queries.num_rows, TILE_QUERIES)
        ]
        return queries.drop_columns("excluded").append_column(
            "matches", pa.chunked_array(chunks)
        )

    def _matches(self, queries: pa.Table) -> pa.ListArray:
        excluded = queries["excluded"].combine_chunks()
        shard_idx = pc.index_in(excluded.flatten(), value_set=self._ids)
        excluded_rows = (
            pc.list_parent_indices(excluded).filter(shard_idx.is_valid()).to_numpy()
        )
        excluded_cols = self._place_of_id[shard_idx.drop_null().to_numpy()]

        query_vectors = to_matrix(queries["features"])
        scores, top_ids = self._scan(query_vectors, excluded_rows, excluded_cols)
        has_match = scores > -np.inf
        query_idx = has_match.nonzero()[0]
        top_ids = top_ids[has_match]

        # Matrix multiplication rounding varies with tile shape, so recompute the final scores independently of it.
        top_vectors = self._vectors[self._place_of_id[top_ids]].reshape(
            -1, query_vectors.shape[1]
        )
        scores = (query_vectors[query_idx].astype(float) * top_vectors).sum(axis=1)
        if self._decimals is not None:
            scores = scores.round(self._decimals)
        order = np.lexsort((top_ids, -scores, query_idx))
        matches = pa.StructArray.from_arrays(
            [self._ids.take(top_ids[order]), scores[order]], ["id", "score"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, has_match.sum(axis=1).cumsum()), matches
        )

    def _scan(
        self, queries: np.ndarray, excluded_rows: np.ndarray, excluded_cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top scores and their ids, masking the excluded cells. The tile width grows during the scan."""
        top_scores = np.full((len(queries), self._n), -np.inf, queries.dtype)
        top_ids = np.full(top_scores.shape, -1)
        bound_factor = (
            np.linalg.norm(queries, axis=1) * self._max_cosine * ROUNDING_MARGIN
        )
        margin = 0 if self._decimals is None else 10.0**-self._decimals
        start = 0
        while start < len(self._vectors):
            is_active = (
                bound_factor * self._lengths[start] + margin >= top_scores[:, -1]
            )
            if not is_active.any():
                break
            stop = start + min(max(start, 4 * self._n), TILE_VECTORS)
            scores = queries[is_active] @ self._vectors[start:stop].T
            if self._decimals is not None:
                scores = scores.round(self._decimals)
            in_tile = (
                is_active[excluded_rows]
                & (excluded_cols >= start)
                & (excluded_cols < stop)
            )
            scores[
                is_active.cumsum()[excluded_rows[in_tile]] - 1,
                excluded_cols[in_tile] - start,
            ] = -np.inf
            top_scores[is_active], top_ids[is_active] = _merge_top_scores(
                top_scores[is_active],
                top_ids[is_active],
                scores,
                self._id_at_place[start:stop],
            )
            start = stop
        return top_scores, top_ids


def attach_exclusions(rows: pa.Table) -> pa.Table:
    """Left join the query rows (where ``excluded`` is null) to the exclusion lists in the remaining rows, on ``id``."""
    if not rows.num_rows:
        return rows
    queries = rows.filter(rows["excluded"].is_null())
    exclusions = rows.filter(rows["excluded"].is_valid())
    indices = pc.index_in(
        queries["id"], value_set=exclusions["id"].combine_chunks(), skip_nulls=True
    )
    return queries.drop_columns("excluded").append_column(
        "excluded", exclusions["excluded"].combine_chunks().take(indices)
    )


def _merge_top_scores(
    top_scores: np.ndarray, top_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge a tile's scores into the running top-N lists, which are sorted by score descending, then by id."""
    n = top_scores.shape[1]
    last_score = top_scores[:, -1]
    last_id = top_ids[:, -1]
    threshold = np.where(
        ids.min() < last_id, last_score, np.nextafter(last_score, np.inf)
    )
    rows, columns = np.divmod(
        np.flatnonzero(scores >= threshold[:, None]), scores.shape[1]
    )
    is_candidate = (scores[rows, columns] > last_score[rows]) | (
        ids[columns] < last_id[rows]
    )
    rows = rows[is_candidate]
    columns = columns[is_candidate]
    changed_rows = np.unique(rows)
    all_rows = np.concatenate([changed_rows.repeat(n), rows])
    all_scores = np.concatenate(
        [top_scores[changed_rows].ravel(), scores[rows, columns]]
    )
    all_ids = np.concatenate([top_ids[changed_rows].ravel(), ids[columns]])
    order = np.lexsort((all_ids, -all_scores, all_rows))
    keep_idx = order[
        np.searchsorted(all_rows[order], changed_rows)[:, None] + np.arange(n)
    ]
    top_scores[changed_rows], top_ids[changed_rows] = (
        all_scores[keep_idx],
        all_ids[keep_idx],
    )
    return top_scores, top_ids
