"""Find all pairs of 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
distance - m + 1. Any two fingerprints within the distance are then within the threshold of at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", ICDE 2018). Every partitioning and valid
threshold allocation finds all pairs, so both are chosen purely to minimise cost: correlated bits are grouped,
and each fingerprint allocates its thresholds to the partitions with the fewest expected candidates.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, explode, lit

from riskloom.operators.keyed import join_skew_safe
from riskloom.runtime import checkpoint

FINGERPRINT_BITS = 64
MAX_PARTITIONS = 8
# Shuffling one probe takes about as long as verifying this many candidates.
PROBE_COST = 16
# Above this bucket size, looking up every possible neighbour is cheaper than scanning the bucket.
BUCKET_SKEW_THRESHOLD = 8192
_CELL_BITS = 11
_PROBES_PER_BATCH = 1 << 20
_ALL_BITS = tuple(range(FINGERPRINT_BITS))
_PROBE_SCHEMA = "node long, fingerprint long, mask long, bucket long"


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, split into cells small enough for an exact histogram of their values."""

    bits: tuple[int, ...]

    @property
    def cells(self) -> list[tuple[int, ...]]:
        return [
            self.bits[start : start + _CELL_BITS]
            for start in range(0, len(self.bits), _CELL_BITS)
        ]

    @property
    def mask(self) -> np.int64:
        return _build_bit_masks([self.bits])[0]

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the partition's bits."""
        return _build_bit_masks(
            [
                subset
                for count in range(threshold + 1)
                for subset in combinations(self.bits, count)
            ]
        )

    def probe_counts(self, distance: int) -> np.ndarray:
        """Return the number of probes for each threshold from 0 to ``distance``."""
        return np.cumsum(
            [float(comb(len(self.bits), count)) for count in range(distance + 1)]
        )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and, for each cell and value, the fraction of fingerprints at each distance from that value."""

    distance: int
    population: int
    partitions: tuple[BitPartition, ...]
    shares: dict[tuple[int, ...], np.ndarray]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the probe threshold for each partition and fingerprint."""
        bits = _bit_matrix(fingerprints)
        return allocate_thresholds(
            [self._costs(partition, bits) for partition in self.partitions]
        )[0]

    def _costs(self, partition: BitPartition, bits: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost of each threshold, assuming the cells are independent."""
        counts = np.zeros((len(bits), self.distance + 1))
        counts[:, 0] = self.population
        for cell in partition.cells:
            fractions = self.shares[cell][_cell_values(bits, cell)]
            distances = range(self.distance + 1)
            counts = np.stack(
                [
                    (counts[:, : d + 1] * fractions[:, d::-1]).sum(axis=1)
                    for d in distances
                ],
                axis=1,
            )
        return counts.cumsum(axis=1) + PROBE_COST * partition.probe_counts(
            self.distance
        )


def allocate_thresholds(costs: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost valid thresholds by partition and query, and their cost, using dynamic programming.

    ``costs[partition][query, t]`` is the cost of threshold t, which uses t + 1 units of the budget. Skipping a
    partition (threshold -1) is free and uses none. Exactly distance + 1 units must be allocated.
    """
    n_queries, budget = costs[0].shape
    min_cost = np.full((n_queries, budget + 1), np.inf)
    min_cost[:, 0] = 0
    choices = []
    for cost in costs:
        options = np.full((budget + 1, *min_cost.shape), np.inf)
        options[0] = min_cost
        for units in range(1, budget + 1):
            options[units, :, units:] = (
                min_cost[:, : budget + 1 - units] + cost[:, units - 1, None]
            )
        choices.append(options.argmin(axis=0))
        min_cost = options.min(axis=0)
    remaining = np.full(n_queries, budget)
    thresholds = []
    for choice in reversed(choices):
        units = choice[np.arange(n_queries), remaining]
        thresholds.append(units - 1)
        remaining -= units
    return np.stack(thresholds[::-1]), min_cost[:, budget]


def group_correlated_bits(
    cooccurrence: np.ndarray, n_partitions: int
) -> tuple[BitPartition, ...]:
    """Build ``n_partitions`` balanced partitions, greedily adding the bit most correlated with the current members.

    ``cooccurrence[i, j]`` is the fraction of fingerprints in which bits i and j are both set.
    """
    means = np.diag(cooccurrence)
    stds = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = (
        np.abs(cooccurrence - np.outer(means, means))
        / np.outer(stds, stds)
        * (1 - np.eye(FINGERPRINT_BITS))
    )
    unassigned, partitions = list(_ALL_BITS), []
    for remaining in range(n_partitions, 0, -1):
        members = []
        for _ in range(len(unassigned) // remaining):
            scores = abs_corr[np.ix_(unassigned, members or unassigned)].sum(axis=1)
            members.append(unassigned.pop(int(scores.argmax())))
        partitions.append(BitPartition(tuple(members)))
    return tuple(partitions)


def choose_partition_count(population: int, distance: int) -> int:
    """Return the lowest-cost partition count for uniform fingerprints. Larger inputs get fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        probes = BitPartition(_ALL_BITS[: FINGERPRINT_BITS // count]).probe_counts(
            distance
        )
        return allocate_thresholds(
            [
                probes[None]
                * (PROBE_COST + population / 2 ** (FINGERPRINT_BITS // count))
            ]
            * count
        )[1][0]

    return min(range(2, MAX_PARTITIONS + 1), key=estimate_cost)


def plan_search(
    nodes: DataFrame, distance: int, n_partitions: int | None = None
) -> SearchPlan:
    """Build a search plan from the bit correlations and per-cell histograms of all fingerprints."""
    moments = _total(
        nodes,
        lambda bits: np.append(bits.T @ bits, len(bits)),
        FINGERPRINT_BITS * FINGERPRINT_BITS + 1,
    )
    population = max(int(moments[-1]), 1)
    cooccurrence = moments[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / population
    partitions = group_correlated_bits(
        cooccurrence, n_partitions or choose_partition_count(population, distance)
    )
    cells = [cell for partition in partitions for cell in partition.cells]
    values = np.arange(1 << _CELL_BITS)

    def compute_histograms(bits: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_cell_values(bits, cell), minlength=len(values))
                for cell in cells
            ]
        )

    def compute_distance_fractions(histogram: np.ndarray) -> np.ndarray:
        flips = [
            values[np.bitwise_count(values) == count] for count in range(distance + 1)
        ]
        return (
            np.stack(
                [histogram[values[:, None] ^ flip].sum(axis=1) for flip in flips],
                axis=1,
            )
            / population
        )

    histograms = _total(nodes, compute_histograms, len(cells) * len(values)).reshape(
        len(cells), -1
    )
    return SearchPlan(
        distance,
        population,
        partitions,
        dict(zip(cells, map(compute_distance_fractions, histograms))),
    )


def find_pairs_within_distance(
    nodes: DataFrame,
    distance: int,
    n_partitions: int | None = None,
    skew_threshold: int = BUCKET_SKEW_THRESHOLD,
) -> DataFrame:
    """Return the pairs ``(node, other)`` within ``distance`` bits where ``other < node``. May contain duplicates.

    ``nodes`` must be materialised and have one ``node`` per distinct ``fingerprint``. A fingerprint that would
    probe a skewed bucket looks up all its possible neighbours instead, using a single partition of all bits with
    the full distance as its threshold. This is still exact, and bounds the work per fingerprint regardless of
    the number of near-duplicates.
    """
    plan = plan_search(nodes, distance, n_partitions)
    index = _build_index(nodes, plan.partitions)
    probes = _generate_probes(nodes, plan.partitions, plan.thresholds)
    skewed = checkpoint(
        index.groupBy("mask", "bucket")
        .count()
        .filter(col("count") > skew_threshold)
        .drop("count")
    )
    if not skewed.isEmpty():
        full_width = [BitPartition(_ALL_BITS)]
        join_keys = ["mask", "bucket"]
        probes = checkpoint(probes)
        skewed_nodes = (
            join_skew_safe(probes, skewed, join_keys, "left_semi")
            .select("node", "fingerprint")
            .distinct()
        )
        lookups = _generate_probes(
            skewed_nodes,
            full_width,
            lambda fingerprints: np.full((1, len(fingerprints)), distance),
        )
        probes = join_skew_safe(probes, skewed, join_keys, "left_anti").unionByName(
            lookups
        )
        index = join_skew_safe(index, skewed, join_keys, "left_anti").unionByName(
            _build_index(nodes, full_width)
        )
    pair_distance = bit_count(col("fingerprint").bitwiseXOR(col("other_fingerprint")))
    candidates = probes.join(index, ["mask", "bucket"])
    return candidates.filter(
        (col("other") < col("node")) & (pair_distance <= distance)
    ).select("node", "other")


def _build_index(nodes: DataFrame, partitions: Sequence[BitPartition]) -> DataFrame:
    masks = array(*(lit(int(partition.mask)).cast("long") for partition in partitions))
    entries = nodes.select(
        col("node").alias("other"),
        col("fingerprint").alias("other_fingerprint"),
        explode(masks).alias("mask"),
    )
    return entries.withColumn(
        "bucket", col("other_fingerprint").bitwiseAND(col("mask"))
    )


def _generate_probes(
    nodes: DataFrame,
    partitions: Sequence[BitPartition],
    threshold_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["node"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for partition, thresholds in zip(partitions, threshold_fn(fingerprints)):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    flips = partition.flips(threshold)
                    rows = np.flatnonzero(thresholds == threshold)
                    for chunk in np.array_split(
                        rows, len(rows) * len(flips) // _PROBES_PER_BATCH + 1
                    ):
                        row_idx = np.repeat(chunk, len(flips))
                        buckets = (fingerprints[row_idx] & partition.mask) ^ np.tile(
                            flips, len(chunk)
                        )
                        columns = [
                            ids[row_idx],
                            fingerprints[row_idx],
                            np.full(len(row_idx), partition.mask),
                            buckets,
                        ]
                        yield pa.record_batch(
                            columns, ["node", "fingerprint", "mask", "bucket"]
                        )

    return nodes.mapInArrow(generate_probe_batches, _PROBE_SCHEMA)


def _total(
    nodes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch's fingerprint bit matrix and sum the resulting vectors of ``size`` counts."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count_fn(_bit_matrix(batch["fingerprint"].to_numpy())).astype(
                np.int64
            )
        yield pa.record_batch({"place": np.flatnonzero(total), "n": total[total != 0]})

    sums = (
        nodes.mapInArrow(aggregate_partition, "place long, n long")
        .groupBy("place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    total = np.zeros(size, np.int64)
    total[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return total


def _bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return ((fingerprints[:, None] >> np.arange(FINGERPRINT_BITS)) & 1).astype(
        np.float64
    )


def _cell_values(bits: np.ndarray, cell: tuple[int, ...]) -> np.ndarray:
    return (bits[:, cell] @ 2.0 ** np.arange(len(cell))).astype(np.int64)


def _build_bit_masks(bit_sets: Sequence[Sequence[int]]) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
