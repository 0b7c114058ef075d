"""Find the periodic runs of a sequence using a suffix automaton whose suffix links form a link-cut tree.

The states on the path from a prefix's state to the root represent all suffixes of that prefix. Each state
is coloured with the last end position of its suffixes, and states of the same colour form a path segment,
stored as a splay tree. Appending a word recolours its whole path in amortised logarithmic time.

Each segment visited shows that the suffixes up to some length also ended a certain distance earlier.
If that distance is at most the length, the two occurrences adjoin or overlap and form a square (tandem repeat).
"""

from collections.abc import Hashable, Iterator, Sequence

_NONE, _ROOT = 0, 1


def maximal_runs(words: Sequence[Hashable]) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, smallest period) for each maximal run that spans at least two periods."""
    automaton = _SuffixAutomaton(len(words))
    for end, word in enumerate(words, 1):
        for previous_end, suffix_len in automaton.append(word):
            # A distance below the suffix length indicates a later square in a run that was already reported.
            if (period := end - previous_end) == suffix_len:
                start, stop = end - 2 * period, end
                while stop < len(words) and words[stop] == words[stop - period]:
                    stop += 1
                yield start, stop - start, period


class _SuffixAutomaton:
    """The suffix automaton of the words appended so far."""

    def __init__(self, capacity: int) -> None:
        self._moves: list[dict[Hashable, int]] = [{}, {}]
        self._link, self._longest = [_NONE, _NONE], [0, 0]
        self._last = _ROOT
        self._paths = _LinkCutTree(2 * capacity + 2)

    def append(self, word: Hashable) -> list[tuple[int, int]]:
        """Append a word and return (previous end position, longest suffix length) for each segment on its path."""
        transitions = self._moves
        link = self._link
        max_len = self._longest
        state = self._last
        new_state = self._add_state({}, _ROOT, max_len[self._last] + 1)
        while state and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state:
            link[new_state] = target = transitions[state][word]
            if max_len[target] > max_len[state] + 1:
                clone = self._add_state(
                    transitions[target].copy(), link[target], max_len[state] + 1
                )
                link[new_state] = link[target] = clone
                self._paths.insert_above(target, clone)
                while state and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = link[state]
        self._last = new_state
        return [
            (end, max_len[entry_state])
            for end, entry_state in self._paths.add_leaf(
                new_state, link[new_state], max_len[new_state]
            )
        ]

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, max_len: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_len)
        return len(self._link) - 1


class _LinkCutTree:
    """A link-cut tree. The root of each splay tree stores its segment's colour and path-parent pointer."""

    def __init__(self, size: int) -> None:
        self._higher, self._lower, self._up, self._colour = (
            [_NONE] * size for _ in range(4)
        )

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert ``new_node`` between ``node`` and its parent, in the same segment as ``node``."""
        self._splay(node)
        self._higher[new_node] = left_child = self._higher[node]
        self._higher[node] = self._up[left_child] = new_node
        self._up[new_node] = node

    def add_leaf(self, leaf: int, parent: int, colour: int) -> list[tuple[int, int]]:
        """Link a leaf and recolour its path to the root. Return (old colour, entry node) for each segment visited."""
        right = self._lower
        parents = self._up
        colours = self._colour
        parents[leaf], child, node, segments = parent, leaf, parent, []
        while node:
            self._splay(node)
            segments.append((colours[node], node))
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, parents[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        left = self._higher
        right = self._lower
        parents = self._up
        while left[parent := parents[node]] == node or right[parent] == node:
            if (
                left[grandparent := parents[parent]] == parent
                or right[grandparent] == parent
            ):
                self._rotate(
                    parent
                    if (left[grandparent] == parent) == (left[parent] == node)
                    else node
                )
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        left = self._higher
        right = self._lower
        parents = self._up
        parent = parents[node]
        grandparent = parents[node] = parents[parent]
        if left[grandparent] == parent:
            left[grandparent] = node
        elif right[grandparent] == parent:
            right[grandparent] = node
        else:
            self._colour[node] = self._colour[parent]
        same_side, opposite_side = (
            (left, right) if left[parent] == node else (right, left)
        )
        same_side[parent] = inner_child = opposite_side[node]
        opposite_side[node] = parents[inner_child] = parent
        parents[parent] = node
