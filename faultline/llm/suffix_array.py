"""Non-recursive suffix array construction with GSACA (Baier, "Linear-time Suffix Sorting", 2016).

The first phase groups suffixes by their longest Lyndon prefix, processing groups in descending order.
The second induces the order within each group from the suffixes already placed. Both phases are
sequential within a text, so NumPy operations are vectorised across many short texts in lockstep.
"""

import numpy as np

from faultline.llm.arrays import lengths_to_parent_indices, ranges, find_runs
from faultline.llm.texts import TextBatch


def build_suffix_arrays(texts: TextBatch) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``texts.data``."""
    # Terminate each text with a sentinel that sorts before every byte.
    symbols = np.insert(texts.data.astype(np.uint16) + 1, texts.bounds[1:], 0)
    offsets = texts.bounds + np.arange(len(texts) + 1)
    groups, previous_smaller = _group_by_lyndon_prefix(symbols, offsets)
    suffix_array = _order_within_groups(groups, previous_smaller, offsets)
    return np.delete(suffix_array, offsets[:-1]) - lengths_to_parent_indices(
        texts.lengths
    )


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first slot in the suffix array.

    A group's member list is written once, in text order, when the group is created. Deletion is lazy:
    suffixes that have moved to another group are skipped on read, so a move takes constant time.
    """

    def __init__(self, suffixes: np.ndarray, keys: np.ndarray):
        count = len(suffixes)
        self.of = np.empty(count, np.int64)
        self.ending_at = np.empty(count + 1, np.int64)
        self._sizes, self._list_starts, self._list_lengths = np.empty(
            (3, count), np.int64
        )
        self._lists = np.empty(2 * count, np.int64)
        self._listed = 0
        self._found(suffixes, keys, np.arange(count))

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in the given groups."""
        lengths = self._list_lengths[groups]
        candidates = self._lists[ranges(self._list_starts[groups], lengths)]
        return candidates[self.of[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes to new groups directly above their current ones, in ascending order of ``ranks``."""
        keys = self.of[suffixes] << 32 | ranks
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        run_starts, n_moved = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        n_remaining = self._sizes[old_groups] - n_moved
        self._sizes[old_groups] = n_remaining
        ends = old_groups + n_remaining
        is_nonempty = n_remaining > 0
        self.ending_at[ends[is_nonempty]] = old_groups[is_nonempty]
        self._found(suffixes, keys, ranges(ends, n_moved))

    def _found(self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        run_starts, sizes = find_runs(keys)
        groups = slots[run_starts]
        self.of[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes] = groups
        self._sizes[groups] = self._list_lengths[groups] = sizes
        self._list_starts[groups] = self._listed + run_starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's final group and the nearest preceding position in a lower group."""
    text_indices = lengths_to_parent_indices(np.diff(offsets))
    by_first_symbol = np.lexsort(
        (symbols, text_indices.astype(np.min_scalar_type(len(offsets))))
    )
    groups = _SuffixGroups(
        by_first_symbol, text_indices << 16 | symbols[by_first_symbol]
    )

    # Suffixes in unprocessed groups form a doubly linked list in text order.
    prev_ptr = np.arange(len(symbols)) - 1
    next_ptr = np.arange(len(symbols)) + 1
    cursors, min_slots = offsets[1:], offsets[:-1] + 1
    while (is_active := cursors > min_slots).any():
        cursors = groups.ending_at[cursors[is_active]]
        min_slots = min_slots[is_active]
        suffixes = groups.members(cursors)

        # Members adjacent in the list form a chain that repeats one Lyndon word, and share a prev pointer.
        predecessors = prev_ptr[suffixes]
        is_chain_start = np.ones(len(suffixes) + 1, bool)
        is_chain_start[1:-1] = predecessors[1:] != suffixes[:-1]
        chain_offsets = is_chain_start.nonzero()[0]
        parents = predecessors[chain_offsets[:-1]]
        chain_lengths = chain_offsets[1:] - chain_offsets[:-1]
        prev_ptr[suffixes] = parents.repeat(chain_lengths)

        # Each chain extends the Lyndon prefix of its parent suffix, which moves the parent to a higher group.
        successors = next_ptr[suffixes[chain_offsets[1:] - 1]]
        next_ptr[parents], prev_ptr[successors] = successors, parents
        groups.promote(parents, chain_lengths)
    return groups.of, prev_ptr


def _order_within_groups(
    groups: np.ndarray, previous_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Scan each array in order, appending suffixes whose Lyndon prefix ends at the current suffix to their groups."""
    suffix_array = np.empty(len(groups), np.int64)
    next_slot = np.arange(len(groups))
    is_placed = np.zeros(len(groups), bool)
    cursors, last = offsets[:-1], offsets[1:] - 1
    suffix_array[cursors], is_placed[last] = last, True

    pending = last - 1
    while len(cursors):
        is_new = ~is_placed[pending]
        suffixes = pending[is_new]
        group_ids = groups[suffixes]
        slots = next_slot[group_ids]
        suffix_array[slots], next_slot[group_ids], is_placed[suffixes] = (
            suffixes,
            slots + 1,
            True,
        )
        pending[is_new] = previous_smaller[suffixes]

        can_advance = is_placed[pending]
        cursors = cursors + can_advance
        if not (is_active := cursors <= last).all():
            cursors, last, pending, can_advance = (
                array[is_active] for array in (cursors, last, pending, can_advance)
            )
        pending = np.where(can_advance, suffix_array[cursors] - 1, pending)
    return suffix_array
