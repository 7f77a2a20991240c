"""Link 64-bit fingerprints within a Hamming distance using a self-join of their binary trie.

Pairs of trie nodes are traversed together while tracking the Hamming distance between their prefixes. A pair and its
subtrees are pruned once that distance exceeds the error budget.

Allowing all r errors at the root would prune nothing in the upper levels, so the bits are split into r + 1 blocks and
rotated to start at each block. By the cycle lemma, every matching pair has a rotation with no errors in the first
block, at most one in the first two, and so on. The budget can therefore start at 0 and grow by one per block without
missing a pair.

Spark expands node pairs that are too large for one task. The rest of the traversal runs in NumPy within each task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortforge.errors import UsageError
from cohortforge.operators.frames import lookup_table
from cohortforge.session import materialize

FINGERPRINTS_PER_TASK = 200_000

# A node pair is keyed by its rotation index, depth in bits, the smaller of the two prefixes, and their XOR.
_NODE_PAIR_KEYS = ["turn", "depth", "prefix", "errors"]
_STRIDE = 4
_PAIRS_PER_BATCH = 2**17


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    fingerprints_per_task: int = FINGERPRINTS_PER_TASK,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as the graph of all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct, non-null values in ``fingerprint`` and is scanned twice. Node pairs larger
    than ``fingerprints_per_task`` are split first, and each task returns fewer edges than it receives fingerprints.
    """
    if not 0 <= max_distance < 64 or fingerprints_per_task < 2:
        raise UsageError(
            "The bit distance must be 0 to 63, and a task must take at least two fingerprints."
        )
    n_blocks = max_distance + 1
    budget = [max(-(-depth * n_blocks // 64) - 1, 0) for depth in range(65)]
    rotations = F.array(
        *(_rotate_fingerprint(64 * block // n_blocks) for block in range(n_blocks))
    )
    members = fingerprints.select(
        "fingerprint",
        F.posexplode(rotations).alias("turn", "bits"),
        F.expr("0L AS errors"),
    )

    depth, ready_dfs = 64 // n_blocks, []
    while True:
        node_prefix = F.shiftleft(F.shiftright("bits", 64 - depth), 64 - depth)
        keyed = members.withColumns(
            {
                "depth": F.lit(depth),
                "prefix": F.least(node_prefix, node_prefix.bitwiseXOR(F.col("errors"))),
            }
        )
        both_exist = (
            F.min(node_prefix).bitwiseXOR(F.max(node_prefix)) == F.col("errors")
        ).alias("both_exist")
        pair_sizes = keyed.groupBy(*_NODE_PAIR_KEYS).agg(
            F.count("*").alias("n"), both_exist
        )
        oversized = materialize(pair_sizes.filter(F.col("n") > fingerprints_per_task))
        if oversized.count() == 0:
            break
        ready_dfs.append(
            keyed.join(lookup_table(oversized), _NODE_PAIR_KEYS, "left_anti")
        )
        next_depth = min(depth + _STRIDE, 64)
        to_expand = keyed.join(
            lookup_table(oversized.filter("both_exist")), _NODE_PAIR_KEYS, "left_semi"
        )
        members, depth = (
            materialize(
                _expand_node_pairs(to_expand, depth, next_depth, budget[next_depth])
            ),
            next_depth,
        )

    pairs = (
        reduce(DataFrame.unionByName, ready_dfs, keyed)
        .repartition(*_NODE_PAIR_KEYS)
        .sortWithinPartitions(*_NODE_PAIR_KEYS, "bits")
    )
    return pairs.mapInArrow(
        partial(_find_partition_edges, np.array(budget), fingerprints_per_task),
        "a bigint, b bigint",
    )


def _rotate_fingerprint(shift: int) -> Column:
    return F.shiftleft("fingerprint", shift).bitwiseOR(
        F.shiftrightunsigned("fingerprint", (64 - shift) % 64)
    )


def _expand_node_pairs(
    members: DataFrame, depth: int, next_depth: int, budget: int
) -> DataFrame:
    """Replicate each fingerprint to every pair within the error budget that includes its node at ``next_depth``."""
    xor_masks = [
        bits for bits in range(2 ** (next_depth - depth)) if bits.bit_count() <= budget
    ]
    exploded = members.withColumn(
        "difference", F.explode(F.lit(xor_masks).cast("array<bigint>"))
    )
    errors = F.col("errors").bitwiseOR(F.shiftleft("difference", 64 - next_depth))
    return exploded.select(
        "fingerprint", "turn", "bits", errors.alias("errors")
    ).filter(F.bit_count("errors") <= budget)


def _find_partition_edges(
    budget: np.ndarray, at_once: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the edges of a sorted partition, processing it in chunks that never split a node pair."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if buffer.num_rows > at_once:
            last_pair_start = int(np.flatnonzero(~_same_pair_as_next(buffer))[-1]) + 1
            yield _find_edges(buffer[:last_pair_start], budget)
            buffer = buffer[last_pair_start:]
    if buffer is not None:
        yield _find_edges(buffer, budget)


def _same_pair_as_next(members: pa.RecordBatch) -> np.ndarray:
    keys = [members[name].to_numpy() for name in _NODE_PAIR_KEYS]
    return np.logical_and.reduce([key[1:] == key[:-1] for key in keys])


def _find_edges(members: pa.RecordBatch, budget: np.ndarray) -> pa.RecordBatch:
    """Find spanning edges by traversing node pairs to the leaves, depth-first to keep the stack small."""
    trie = _Trie(
        members["bits"].to_numpy().view(np.uint64), _same_pair_as_next(members)
    )
    components = _UnionFind(members["fingerprint"].to_numpy())
    # A self-pair starts from the children of each fork in its subtree. Distinct nodes start from the children of
    # their lowest common ancestor.
    leaf = trie.first[trie.forks]
    is_seed = (members["errors"].to_numpy()[leaf] == 0) | (
        trie.depth[trie.forks] < members["depth"].to_numpy()[leaf]
    )
    stack = [trie.children[:, trie.forks[is_seed]]]
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _PAIRS_PER_BATCH:
            stack += np.array_split(pairs, 2, axis=1)[::-1]
            continue
        first = trie.first[pairs]
        depth = trie.depth[pairs].min(axis=0)
        errors = np.bitwise_count(
            (trie.bits[first[0]] ^ trie.bits[first[1]])
            >> (64 - depth).astype(np.uint64)
        )
        is_candidate = (errors <= budget[depth]) & ~components.already_one(
            first, trie.last[pairs]
        )
        components.unite(first[:, is_candidate & (depth == 64)])
        if (should_expand := is_candidate & (depth < 64)).any():
            stack.append(trie.step_down(pairs[:, should_expand]))
    return components.links()


class _Trie:
    """Path-compressed tries over sorted runs. For n values, node i is leaf i and node n + i is the fork after it.

    A node's leaves, ``first`` through ``last``, share a prefix of ``depth`` bits.
    """

    def __init__(self, bits: np.ndarray, same_run: np.ndarray):
        n, diff_mask = len(bits), bits[1:] ^ bits[:-1]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_mask |= diff_mask >> shift
        self.bits = bits
        self.depth = np.append(np.full(n, 64), 64 - np.bitwise_count(diff_mask))
        self.first = np.arange(2 * n - 1)
        self.last = np.arange(2 * n - 1)
        self.children = np.zeros((2, 2 * n - 1), np.int64)
        gaps = np.flatnonzero(same_run)
        self.forks = n + gaps[np.argsort(-self.depth[n + gaps], kind="stable")]

        node_by_start = np.arange(n)
        node_by_end = np.arange(n)
        for level in np.split(
            self.forks, np.flatnonzero(np.diff(self.depth[self.forks])) + 1
        ):
            left, right = self.children[:, level] = (
                node_by_end[level - n],
                node_by_start[level - n + 1],
            )
            self.first[level], self.last[level] = self.first[left], self.last[right]
            node_by_start[self.first[level]] = node_by_end[self.last[level]] = level

    def step_down(self, pairs: np.ndarray) -> np.ndarray:
        """Expand each pair into two by replacing its shallower node with each of that node's children."""
        shallower, deeper = np.where(
            self.depth[pairs[0]] <= self.depth[pairs[1]], pairs, pairs[::-1]
        )
        return np.stack([self.children[:, shallower].T.ravel(), deeper.repeat(2)])


class _UnionFind:
    """Union-find over trie leaves, used to skip the many already-connected pairs in a dense cluster."""

    def __init__(self, fingerprints: np.ndarray):
        self._fingerprints, self._member = np.unique(fingerprints, return_inverse=True)
        self._root = np.arange(len(self._fingerprints))
        self._relabel()

    def already_one(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return whether all leaves in both ranges belong to the same component."""
        is_uniform = (self._stretch[first] == self._stretch[last]).all(axis=0)
        return is_uniform & (self._label[first[0]] == self._label[first[1]])

    def unite(self, leaves: np.ndarray) -> None:
        """Merge the components of each pair of leaves."""
        roots = self._label[leaves]
        while (roots := roots[:, roots[0] != roots[1]]).size:
            np.minimum.at(self._root, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            roots = self._root[roots]
        if leaves.size:
            self._relabel()

    def links(self) -> pa.RecordBatch:
        """Return an edge from each fingerprint to the smallest in its component, excluding self-loops."""
        non_roots = np.flatnonzero(self._root != np.arange(len(self._root)))
        return pa.record_batch(
            {
                "a": self._fingerprints[non_roots],
                "b": self._fingerprints[self._root[non_roots]],
            }
        )

    def _relabel(self) -> None:
        self._label = self._root[self._member]
        self._stretch = np.cumsum(np.diff(self._label, prepend=-1) != 0)
