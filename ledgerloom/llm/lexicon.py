"""A lexicon of frequent words as a minimal acyclic transducer.

Words share prefixes and suffixes in one automaton.  Each edge carries how many
words come before those that follow it, so the sum along a word's path is the
word's number, and its token ids are found by that number.  Everything lies in
one int32 array that workers map into memory from a file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

# Longer words are left to the merge rules.
LONGEST = 32


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compile words of 1 to ``LONGEST`` bytes, without zero bytes, and their ids."""
    words = sorted(entries)
    states: dict[tuple, int] = {}  # (accepts, edges) -> number; equal states are one
    reach: list[int] = []  # words accepted from a state on
    path: list[list] = [[False, []]]  # states on the way to the last word, still open

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            accepts, edges = path.pop()
            signature = (accepts, tuple(edges))
            if signature not in states:
                states[signature] = len(states)
                reach.append(accepts + sum(reach[target] for _, target in edges))
            byte, _ = path[-1][1][-1]
            path[-1][1][-1] = (byte, states[signature])

    last = b""
    for word in words:
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        close(shared)
        for byte in word[shared:]:
            path[-1][1].append((byte, -1))
            path.append([False, []])
        path[-1][0] = True
        last = word
    close(0)
    root = (path[0][0], tuple(path[0][1]))
    start = states.setdefault(root, len(states))

    keys, targets, skips = [], [], []
    accepting = np.zeros(len(states), np.int32)
    for (accepts, edges), state in states.items():
        accepting[state] = accepts
        before = int(accepts)
        for byte, target in edges:
            keys.append(state * 256 + byte)
            targets.append(target)
            skips.append(before)
            before += reach[target]
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    ends = np.cumsum([0] + [len(entries[w]) for w in words])
    ids = [i for w in words for i in entries[w]]
    parts = [np.array(keys)[order], np.array(targets)[order], np.array(skips)[order], accepting, ends, np.array(ids)]
    return np.concatenate([[start], [len(p) for p in parts], *parts]).astype(np.int32)


class Lexicon:
    """Looks words up in a compiled lexicon, many at a time."""

    def __init__(self, data: np.ndarray):
        self.start = int(data[0])
        at = np.cumsum([7, *data[1:7]])
        self.keys, self.targets, self.skips, self.accepting, self.ends, self.ids = (
            data[a:b] for a, b in zip(at[:-1], at[1:], strict=True)
        )

    def find(self, words: Sequence[bytes]) -> np.ndarray:
        """Number of each word, or -1."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        number = np.full(len(words), -1, np.int64)
        going = np.flatnonzero((lengths > 0) & (lengths <= LONGEST))
        if not len(going) or not len(self.keys):
            return number
        letters = np.array([words[i] for i in going], f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
        lengths = lengths[going]
        state, skipped = np.full(len(going), self.start, np.int64), np.zeros(len(going), np.int64)
        for depth in range(LONGEST):
            key = state * 256 + letters[:, depth]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            going, letters, lengths, edge = going[on], letters[on], lengths[on], edge[on]
            state, skipped = self.targets[edge].astype(np.int64), skipped[on] + self.skips[edge]
            done = lengths == depth + 1
            accepted = done & (self.accepting[state] == 1)
            number[going[accepted]] = skipped[accepted]
            going, letters, lengths = going[~done], letters[~done], lengths[~done]
            state, skipped = state[~done], skipped[~done]
            if not len(going):
                break
        return number

    def ids_of(self, number: int) -> np.ndarray:
        return self.ids[self.ends[number] : self.ends[number + 1]]
