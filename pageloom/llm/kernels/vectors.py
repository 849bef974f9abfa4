"""Batched pairwise cosine similarity within many small pools of candidate vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pageloom.llm.kernels.arrays import find_runs

# Maximum number of cosine similarities held in memory at once, unless a single pool exceeds it.
_MAX_COSINES_PER_BATCH = 1 << 21


def normalize_vectors(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and L2-normalized vectors, grouped by vector dimension.

    All vectors must be finite and non-zero.
    """
    dims = column.value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        vectors = (
            column.take(rows).flatten().to_numpy().astype(np.float64).reshape(-1, dim)
        )
        # Scale by the largest component first so that squaring cannot overflow or underflow.
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def find_pool_neighbours(
    batches: Iterator[pa.RecordBatch], threshold: float, num_extra: int, max_links: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate neighbour edges for each ``id`` within its ``pool``.

    A link is a pair with cosine similarity of at least ``threshold``. Each vector's candidates are
    its links plus the ``num_extra`` next nearest neighbours, limited to those above its ``floor``.

    A vector that is flagged ``crowded``, or has more than ``max_links`` links in the pool, instead
    gets a single edge with a null cosine to the first vector of its connected component. Input must
    be sorted by pool. Rows with the same non-zero ``side`` are not compared.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_pool_start = find_runs(rows["pool"].to_numpy())[0][-1]
        yield from _propose_neighbours(
            rows.slice(0, last_pool_start), threshold, num_extra, max_links
        )
        pending = [rows.slice(last_pool_start)]
    for rows in pending:
        yield from _propose_neighbours(rows, threshold, num_extra, max_links)


def count_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Count the ``links`` between a tile's query rows (``asking``) and its candidate rows.

    ``others`` weights each link by the neighbour's ``copies``. A query vector (``asks``) also
    appears among the candidates, and its counts are reported only on its query rows.
    """
    ids, is_query, is_query_row, copies = (
        tile[n].to_numpy() for n in ("id", "asks", "asking", "copies")
    )
    weights = np.column_stack([np.ones(len(ids)), copies])
    totals = np.zeros_like(weights)
    for rows, unit_vectors in normalize_vectors(tile["embedding"].combine_chunks()):
        left = rows[is_query_row[rows]]
        right = rows[~is_query_row[rows]]
        adjacency = (
            unit_vectors[is_query_row[rows]] @ unit_vectors[~is_query_row[rows]].T
            >= threshold
        )
        adjacency = (adjacency & (ids[left, None] != ids[right])).astype(np.float64)
        totals[left], totals[right] = (
            adjacency @ weights[right],
            adjacency.T @ weights[left],
        )
    degrees, weighted_degrees = totals.astype(np.int64).T
    counts = pa.table({"id": ids, "links": degrees, "others": weighted_degrees})
    return counts.filter((degrees > 0) & (is_query == is_query_row))


def _propose_neighbours(
    members: pa.RecordBatch, threshold: float, num_extra: int, max_links: int
) -> Iterator[pa.RecordBatch]:
    ids = members["id"].to_numpy()
    floor = members["floor"].to_numpy()
    was_crowded = members["crowded"].to_numpy(zero_copy_only=False)
    for rows, cosines in _iter_pool_cosines(members):
        adjacency = cosines >= threshold
        degrees = adjacency.sum(axis=2)
        is_crowded = was_crowded[rows] | (degrees > max_links)

        is_eligible = ~is_crowded & (num_extra + degrees > 0)
        sources = rows[is_eligible]
        scores = cosines[is_eligible]
        cutoff_idx = np.maximum(rows.shape[1] - num_extra - degrees[is_eligible], 0)[
            :, None
        ]
        cutoff = np.take_along_axis(np.sort(scores), cutoff_idx, axis=1)
        src_idx, dst_idx = np.nonzero(
            (scores >= cutoff) & (scores > floor[sources, None])
        )
        neighbours = rows[np.nonzero(is_eligible)[0][src_idx], dst_idx]
        yield _build_edge_batch(
            ids[sources[src_idx]], ids[neighbours], scores[src_idx, dst_idx]
        )

        pool_idx, src_idx = np.nonzero(is_crowded & (degrees > 0))
        if len(src_idx):
            roots = rows[pool_idx, _label_components(adjacency)[pool_idx, src_idx]]
            yield _build_edge_batch(
                ids[rows[pool_idx, src_idx]],
                ids[roots],
                pa.nulls(len(src_idx), pa.float64()),
            )


def _build_edge_batch(
    ids: np.ndarray, neighbour_ids: np.ndarray, cosines: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch({"id": ids, "neighbour": neighbour_ids, "cosine": cosines})


def _iter_pool_cosines(
    members: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and cosine matrices for batches of equal-sized pools.

    Self-pairs and pairs with the same non-zero ``side`` are masked with -2.
    """
    for rows, unit_vectors in normalize_vectors(members["embedding"]):
        pool, side = (members[name].to_numpy()[rows] for name in ("pool", "side"))
        starts, sizes = find_runs(pool)
        for size in np.unique(sizes[sizes > 1]):
            pool_starts = starts[sizes == size]
            batch_size = max(1, _MAX_COSINES_PER_BATCH // size**2)
            for offset in range(0, len(pool_starts), batch_size):
                indices = pool_starts[offset : offset + batch_size, None] + np.arange(
                    size
                )
                vectors = unit_vectors[indices]
                sides = side[indices]
                cosines = vectors @ vectors.swapaxes(1, 2)
                cosines[
                    (sides[:, :, None] * sides[:, None, :] > 0)
                    | np.eye(size, dtype=bool)
                ] = -2
                yield rows[indices], cosines


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with its connected component's lowest index, for each adjacency matrix."""
    num_pools, size, _ = adjacency.shape
    labels = np.tile(np.arange(size, dtype=np.int32), (num_pools, 1))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels[:, None, :], size).min(axis=2)
        )
        new_labels = np.take_along_axis(new_labels, new_labels, axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels
