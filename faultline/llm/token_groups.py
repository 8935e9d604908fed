"""Groups of similar sets, each stored with its token union, and an exact similarity join between two groups.

This is the token-group matrix of Li, Yu and Koudas, "LES3" (2021). The fraction of a query's tokens in
a group's union is an upper bound on its similarity to every member, so most queries can prune the group.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from faultline.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    sorted_distinct,
    segment_sums,
)

GROUP_TYPE = "struct<nodes: array<long>, sizes: array<long>, lengths: array<int>, held: array<int>, union: array<long>>"

_TOKENS_PER_CHUNK = 2**13


class TokenGroup(NamedTuple):
    """A group of token sets. Member ``i`` has ID ``nodes[i]`` and ``sizes[i]`` tokens, ``lengths[i]`` of them matchable.

    ``held`` concatenates the matchable tokens of all members, as indices into the sorted ``union``.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray
    held: np.ndarray
    union: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Array, sizes: pa.Array, tokens: pa.ListArray) -> Self:
        """Build a group from the given token sets."""
        union, token_indices = np.unique(
            tokens.flatten().to_numpy(), return_inverse=True
        )
        return cls(
            nodes.to_numpy(),
            sizes.to_numpy(),
            tokens.value_lengths().to_numpy(),
            token_indices.astype(np.int32),
            union,
        )

    @classmethod
    def read(cls, struct: pa.StructScalar) -> Self:
        """Deserialize a group from a ``GROUP_TYPE`` struct."""
        return cls(*(struct[name].values.to_numpy() for name in cls._fields))

    def leading_tokens(self, numerator: int, denominator: int) -> np.ndarray:
        """Return the members' distinct prefix tokens, for prefix filtering.

        Any overlap covering at least ``numerator / denominator`` of a member includes a token of its prefix.
        """
        min_overlap = -(-self.sizes * numerator // denominator)
        prefix_lengths = np.maximum(self.lengths - min_overlap + 1, 0)
        return self.union[
            sorted_distinct(
                self.held[ranges(lengths_to_offsets(self.lengths)[:-1], prefix_lengths)]
            )
        ]

    def match(
        self, other: Self, threshold_pct: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the pairs with a Jaccard similarity of at least ``threshold_pct`` percent.

        Returns parallel arrays of this group's nodes, the nodes of ``other`` and their similarities.
        """
        common, left_indices, right_indices = np.intersect1d(
            self.union, other.union, assume_unique=True, return_indices=True
        )
        queries = self._within_bound(left_indices, threshold_pct)
        candidates = other._within_bound(right_indices, threshold_pct)
        overlaps = np.zeros((len(queries), len(candidates)), np.int64)
        for start in range(0, len(common) if overlaps.size else 0, _TOKENS_PER_CHUNK):
            chunk = slice(start, start + _TOKENS_PER_CHUNK)
            overlaps += (
                self._open(queries, left_indices[chunk])
                @ other._open(candidates, right_indices[chunk]).T
            ).astype(np.int64)
        union_sizes = self.sizes[queries, None] + other.sizes[candidates] - overlaps
        rows, cols = np.nonzero(100 * overlaps >= threshold_pct * union_sizes)
        return (
            self.nodes[queries[rows]],
            other.nodes[candidates[cols]],
            overlaps[rows, cols] / union_sizes[rows, cols],
        )

    def _within_bound(
        self, common_indices: np.ndarray, threshold_pct: int
    ) -> np.ndarray:
        """Return the indices of members with enough tokens in the other group's union to reach the threshold."""
        is_common = np.zeros(len(self.union), np.int64)
        is_common[common_indices] = 1
        return np.flatnonzero(
            100 * segment_sums(is_common[self.held], lengths_to_offsets(self.lengths))
            >= threshold_pct * self.sizes
        )

    def _open(self, members: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Build the binary incidence matrix of the given members (rows) and tokens (columns)."""
        columns = np.full(len(self.union), len(tokens))
        columns[tokens] = np.arange(len(tokens))
        lengths = self.lengths[members]
        incidence = np.zeros((len(members), len(tokens) + 1), np.float32)
        incidence[
            lengths_to_parent_indices(lengths),
            columns[
                self.held[ranges(lengths_to_offsets(self.lengths)[members], lengths)]
            ],
        ] = 1
        return incidence[:, :-1]


def spanning_forest_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of a minimal edge set with the same connected components as the input edges."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return nodes[roots[has_parent]], nodes[has_parent]
