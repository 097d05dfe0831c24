"""One deterministic automaton for many patterns, as transition arrays over bytes.

Patterns know characters, escapes, classes, groups, alternatives and ``? * + {n}``. Every
character place is a position; a state is the set of positions just matched by some pattern
that began anywhere before, so one pass finds what any pattern matches.
"""

from __future__ import annotations

import numpy as np


class _Positions:
    """Reads a pattern into its positions: their bytes, and which may follow which."""

    def __init__(self) -> None:
        self.bytes: list[frozenset[int]] = []
        self.follow: list[set[int]] = []

    def read(self, pattern: str) -> tuple[set[int], set[int]]:
        """First and last positions of ``pattern``, which must not match nothing."""
        nullable, first, last, at = self._alternatives(pattern, 0)
        if at < len(pattern) or nullable:
            raise ValueError(f"cannot use pattern {pattern!r}")
        return first, last

    def _alternatives(self, text: str, at: int) -> tuple[bool, set[int], set[int], int]:
        nullable, first, last, at = self._sequence(text, at)
        while at < len(text) and text[at] == "|":
            other, starts, ends, at = self._sequence(text, at + 1)
            nullable, first, last = nullable or other, first | starts, last | ends
        return nullable, first, last, at

    def _sequence(self, text: str, at: int) -> tuple[bool, set[int], set[int], int]:
        nullable, first, last = True, set(), set()
        while at < len(text) and text[at] not in "|)":
            begin = at
            other, starts, ends, at = self._item(text, at)
            times = 1
            if at < len(text) and text[at] == "{":
                stop = text.index("}", at)
                times, after = int(text[at + 1 : stop]), stop + 1
            for turn in range(times):
                if turn:
                    other, starts, ends, at = self._item(text, begin)
                for place in last:
                    self.follow[place] |= starts
                first = first | starts if nullable else first
                last = last | ends if other else set(ends)
                nullable = nullable and other
            at = after if times > 1 or at < len(text) and text[at] == "{" else at
        return nullable, first, last, at

    def _item(self, text: str, at: int) -> tuple[bool, set[int], set[int], int]:
        if text[at] == "(":
            nullable, first, last, at = self._alternatives(text, at + (3 if text.startswith("(?:", at) else 1))
            at += 1
        else:
            held, at = self._class(text, at) if text[at] == "[" else self._character(text, at)
            self.bytes.append(frozenset(held))
            self.follow.append(set())
            nullable, first, last = False, {len(self.bytes) - 1}, {len(self.bytes) - 1}
        if at < len(text) and text[at] in "?*+":
            if text[at] in "*+":
                for place in last:
                    self.follow[place] |= first
            nullable, at = nullable or text[at] in "?*", at + 1
        return nullable, first, last, at

    @staticmethod
    def _character(text: str, at: int) -> tuple[set[int], int]:
        at += text[at] == "\\"
        return {ord(text[at])}, at + 1

    def _class(self, text: str, at: int) -> tuple[set[int], int]:
        held: set[int] = set()
        at += 1
        while text[at] != "]":
            low, at = self._character(text, at)
            high = low
            if text[at] == "-" and text[at + 1] != "]":
                high, at = self._character(text, at + 1)
            held |= set(range(min(low), max(high) + 1))
        return held, at + 1


def compile_patterns(patterns: list[str]) -> dict[str, np.ndarray]:
    """``classes`` of the 256 bytes, ``next`` state by state and class, and ``hits``, a bit a pattern.

    State 0 is the start. ``resets`` marks the bytes after which every state is the start.
    """
    positions = _Positions()
    ends = [positions.read(p) for p in patterns]
    begin = frozenset().union(*(first for first, _ in ends))
    bit = {place: 1 << k for k, (_, last) in enumerate(ends) for place in last}
    members = [tuple(b in held for held in positions.bytes) for b in range(256)]
    kinds = {m: k for k, m in enumerate(dict.fromkeys(members))}
    accepts = [frozenset(p for p, yes in enumerate(m) if yes) for m in kinds]
    # The successors of a set of positions are the union of theirs; both are kept as bit sets.
    mask = lambda places: sum(1 << p for p in places)
    follow, accepts, start = [mask(f) for f in positions.follow], [mask(a) for a in accepts], mask(begin)
    states, rows, order = {0: 0}, [], [0]
    for state in order:
        after, rest = start, state
        while rest:
            low = rest & -rest
            after |= follow[low.bit_length() - 1]
            rest ^= low
        row = []
        for allowed in accepts:
            target = after & allowed
            if target not in states:
                states[target] = len(order)
                order.append(target)
            row.append(states[target])
        rows.append(row)
    hits = np.array([sum({b for p, b in bit.items() if state >> p & 1}) for state in order], np.int64)
    moves, hits = _minimal(np.array(rows), hits)
    classes = np.array([kinds[m] for m in members], np.uint8)
    return {"classes": classes, "next": moves.astype(np.int32), "hits": hits, "resets": (moves == 0).all(axis=0)[classes]}


def _minimal(moves: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart, by refining the partition of their hits."""
    part, count = np.unique(hits, return_inverse=True)[1], 0
    while part.max() + 1 > count:
        count = part.max() + 1
        part = np.unique(np.column_stack([part, part[moves]]), axis=0, return_inverse=True)[1].ravel()
    # Number the parts so that the start stays 0.
    first = np.unique(part, return_index=True)[1]
    order = np.argsort(first)
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return number[part[moves[first[order]]]], hits[first[order]]


def hits_by_lane(machine: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The patterns that end within each byte span, as bits; all spans advance together."""
    order = np.argsort(-lengths, kind="stable")
    place, ends = starts[order], -lengths[order]
    kinds = machine["classes"][data]
    width = machine["next"].shape[1]
    moves, hits = (machine["next"] * width).ravel(), np.repeat(machine["hits"], width)
    state, found = np.zeros(len(order), np.int32), np.zeros(len(order), np.int64)
    for step in range(int(lengths.max()) if len(lengths) else 0):
        live = int(np.searchsorted(ends, -step, "left"))
        state = moves[state[:live] + kinds[place[:live] + step]]
        found[:live] |= hits[state]
    out = np.empty_like(found)
    out[order] = found
    return out
