"""Link 64-bit fingerprints within a Hamming distance using the pigeonring principle.

The bits are split into a ring of m segments. If two fingerprints differ in at most d bits, some
segment starts a chain whose first l segments differ in at most l * d / m bits, for every l (Qin and
Xiao, 2018). With m = 2d + 1 the first two segments must match exactly, so this chain head serves as
the blocking key. Longer prefixes prune candidate pairs before the full distance check.

Oversized buckets are split rather than truncated. Their members share the head and differ only in
the remaining free bits, which form a new ring. This repeats until every bucket fits the size limit.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wildgrid.llm.batches import iter_batches
from wildgrid.operators.balance import split_skewed_groups
from wildgrid.operators.components import compute_component_labels
from wildgrid.sources.scratch import materialise

MAX_BUCKET_SIZE = 1024
COMPARISON_BATCH_BYTES = 1 << 18
ALL_BITS = -1

# The ring's bitmask, the chain's first segment, and the bits shared by the bucket's members.
BUCKET_KEY = ("ring", "start", "head")
ENTRY_SCHEMA = "ring bigint, start int, head bigint, free bigint, fingerprint bigint"


def find_spanning_edges(
    df: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``(node, other)`` edges between ``fingerprint`` values, which must be non-null.

    The edges form the same connected components as all pairs within ``max_distance`` bits, but
    each bucket emits fewer edges than it has members.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "The distance must be from 0 to the binary logarithm of the bucket size."
        )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_bucket_entries(batch, max_distance)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets in iter_batches(batch, COMPARISON_BATCH_BYTES):
                yield _to_star_edges(_find_close_pairs(buckets, max_distance))

    edge_dfs = []
    pending = df.select("fingerprint", F.lit(ALL_BITS).cast("long").alias("free"))
    while pending is not None:
        deduplicated = pending.select("fingerprint", "free").distinct()
        entries = materialise(deduplicated.mapInArrow(assign_buckets, ENTRY_SCHEMA))
        non_skewed, pending = split_skewed_groups(entries, BUCKET_KEY, max_bucket_size)
        buckets = non_skewed.groupBy(*BUCKET_KEY).agg(
            F.collect_list("fingerprint").alias("members")
        )
        candidate_buckets = buckets.filter(F.size("members") > 1)
        edge_dfs.append(
            candidate_buckets.mapInArrow(build_edges, "node bigint, other bigint")
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def _prefix_thresholds(max_distance: int) -> np.ndarray:
    """Return the maximum Hamming distance allowed for each prefix of a chain."""
    segment_count = 2 * max_distance + 1
    return np.arange(1, segment_count + 1) * max_distance // segment_count


def _prefix_masks(ring: int, segment_count: int) -> np.ndarray:
    """Return the bitmask of every chain prefix for each starting segment."""
    bits = [1 << pos for pos in range(64) if ring >> pos & 1]
    boundaries = [
        len(bits) * segment // segment_count for segment in range(segment_count + 1)
    ]
    segments = [sum(bits[low:high]) for low, high in pairwise(boundaries)]
    chains = [
        [*accumulate(segments[start:] + segments[:start])]
        for start in range(segment_count)
    ]
    return np.array(chains, np.uint64).view(np.int64)


def _build_bucket_entries(
    batch: pa.RecordBatch, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Emit one bucket entry per fingerprint for each chain in the ring of its free bits."""
    thresholds = _prefix_thresholds(max_distance)
    fingerprints = batch["fingerprint"].to_numpy()
    ring = batch["free"].to_numpy()
    unique_rings, ring_indices = np.unique(ring, return_inverse=True)
    masks = np.array(
        [_prefix_masks(bits, len(thresholds)) for bits in unique_rings.tolist()]
    )
    for start in range(len(thresholds)):
        free_mask = (
            ring & ~masks[ring_indices, start, np.count_nonzero(thresholds == 0) - 1]
        )
        starts = np.full(len(ring), start, np.int32)
        bucket_key = {"ring": ring, "start": starts, "head": fingerprints & ~free_mask}
        yield pa.record_batch(
            bucket_key | {"free": free_mask, "fingerprint": fingerprints}
        )


def _find_close_pairs(buckets: pa.RecordBatch, max_distance: int) -> np.ndarray:
    """Return same-bucket fingerprint pairs (2 x N) that pass the prefix and distance checks."""
    thresholds = _prefix_thresholds(max_distance)
    unique_rings, ring_indices = np.unique(
        buckets["ring"].to_numpy(), return_inverse=True
    )
    masks = np.array(
        [_prefix_masks(bits, len(thresholds)) for bits in unique_rings.tolist()]
    )
    chains = masks[ring_indices, buckets["start"].to_numpy()].view(np.uint64)
    sizes = buckets["members"].value_lengths().to_numpy()
    members = buckets["members"].flatten().to_numpy().view(np.uint64)
    bucket_ids = np.repeat(np.arange(len(sizes)), sizes)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)

    pairs, active = [], np.arange(len(members))
    for step in count(1):
        active = active[active + step < bucket_ends[active]]
        if not len(active):
            return np.concatenate(pairs, axis=1).view(np.int64)
        left = active
        diff_bits = members[active] ^ members[active + step]
        for prefix in np.flatnonzero(thresholds[:-1]):
            is_candidate = (
                np.bitwise_count(diff_bits & chains[bucket_ids[left], prefix])
                <= thresholds[prefix]
            )
            left = left[is_candidate]
            diff_bits = diff_bits[is_candidate]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        pairs.append([members[left], members[left + step]])


def _to_star_edges(pairs: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(pairs, return_inverse=True)
    roots = nodes[compute_component_labels(len(nodes), node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
    )
