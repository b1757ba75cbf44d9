"""Probabilities of words from all ways to build them out of a fixed set of subword pieces."""

from __future__ import annotations

import base64

import numpy as np

# Words of more bytes are scored one by one, in stretches of STRETCH bytes that hand on their last values.
LONG = 64
STRETCH = 4096
# Words that are scored together.
AT_ONCE = 20_000
STOP = 0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(vocabulary: str) -> list[bytes]:
    """The pieces of a rank file's text (a base64 piece and its rank on every line), most frequent first.

    Pieces that reach over white space inside a word are left out. A leading
    space marks pieces that begin a word. Every single byte is a piece, so
    every word can be built.
    """
    found = [base64.b64decode(line.split()[0]) for line in vocabulary.splitlines() if line]
    single = [bytes([b]) for b in range(256)]
    white = b"\t\n\r\x0b\x0c"
    usable = [p for p in found if len(p) > 1 and p[1:].split() == [p[1:]] and p[0] not in white]
    return single + usable


def _hash(window: np.ndarray, before: np.ndarray | None) -> np.ndarray:
    value = window.astype(np.uint64) + np.uint64(1)
    return value if before is None else before * _FACTOR + value


class Lattice:
    """Unigram scores of pieces; piece 0 stands for the end of a word."""

    def __init__(self, pieces: list[bytes], log_scores: np.ndarray):
        self.log_scores = log_scores
        self.longest = max(map(len, pieces))
        hashes = np.zeros(len(pieces), np.uint64)
        # By the upper bits of a hash: whether a piece may begin like this.
        self._begun = np.zeros(1 << 22, bool)
        lengths = np.array([len(p) for p in pieces])
        for length in np.unique(lengths):
            same, value = np.flatnonzero(lengths == length), None
            for letters in np.frombuffer(b"".join(pieces[i] for i in same), np.uint8).reshape(-1, length).T:
                value = _hash(letters, value)
                self._begun[value >> np.uint64(42)] = True
            hashes[same] = value
        order = np.argsort(hashes)
        self._hashes, self._ids = hashes[order], order + 1

    def _arcs_from(self, letters: np.ndarray, start: int):
        """(end, rows, pieces) of every piece that begins at ``start`` in each of the equally long words."""
        rows, value = np.arange(len(letters)), None
        for end in range(start + 1, min(letters.shape[1], start + self.longest) + 1):
            value = _hash(letters[rows, end - 1], value)
            begun = np.flatnonzero(self._begun[value >> np.uint64(42)])
            rows, value = rows[begun], value[begun]
            if not len(rows):
                return
            at = np.minimum(np.searchsorted(self._hashes, value), len(self._hashes) - 1)
            same = self._hashes[at] == value
            if same.any():
                yield end, rows[same], self._ids[at[same]]

    def _arcs(self, letters: np.ndarray):
        """(start, end, rows, pieces) of every piece that stands in each of the equally long words."""
        for start in range(letters.shape[1]):
            for end, rows, pieces in self._arcs_from(letters, start):
                yield start, end, rows, pieces

    def _blocks(self, words: list[bytes]):
        """Blocks of (word numbers, letters), equally long words together; a space goes before every word."""
        by_length: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if len(word) < LONG:
                by_length.setdefault(len(word) + 1, []).append(i)
        for length, numbers in by_length.items():
            for at in range(0, len(numbers), AT_ONCE):
                block = numbers[at : at + AT_ONCE]
                yield np.array(block), np.frombuffer(b"".join(b" " + words[i] for i in block), np.uint8).reshape(-1, length)

    def _long(self, words: list[bytes]):
        """(word number, letters) of all other words, a space before each."""
        return ((i, np.frombuffer(b" " + word, np.uint8)) for i, word in enumerate(words) if len(word) >= LONG)

    def _stretch(self, letters: np.ndarray, at: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ends, pieces) of the pieces that begin at each place of a stretch of one word; ends count from ``at``."""
        n = min(STRETCH, len(letters) - at)
        here = np.zeros(n + self.longest - 1, np.uint8)
        there = letters[at : at + len(here)]
        here[: len(there)] = there
        found = list(self._arcs_from(np.lib.stride_tricks.sliding_window_view(here, self.longest), 0))
        starts = np.concatenate([rows for _, rows, _ in found])
        ends = np.concatenate([rows + length for length, rows, _ in found])
        pieces = np.concatenate([p for *_, p in found])
        order = np.argsort(starts, kind="stable")
        order = order[ends[order] <= len(there)]
        cuts = np.searchsorted(starts[order], np.arange(1, n))
        return list(zip(np.split(ends[order], cuts), np.split(pieces[order], cuts), strict=True))

    def _edge(self) -> np.ndarray:
        """Values at the places from a word's start or end on."""
        return np.concatenate([[0.0], np.full(self.longest - 1, -np.inf)])

    def _forward_stretch(self, arcs: list, reached: np.ndarray) -> np.ndarray:
        """Log probability of every prefix that ends in a stretch or within a piece's length of it.

        ``reached`` has what the pieces from before the stretch give to its first places.
        """
        prefix = np.concatenate([reached, np.full(len(arcs), -np.inf)])
        for start, (ends, pieces) in enumerate(arcs):
            prefix[ends] = np.logaddexp(prefix[ends], prefix[start] + self.log_scores[pieces])
        return prefix

    def _long_log_probability(self, letters: np.ndarray) -> float:
        reached = self._edge()
        for at in range(0, len(letters), STRETCH):
            arcs = self._stretch(letters, at)
            reached = self._forward_stretch(arcs, reached)[len(arcs) :]
        return reached[0]

    def _add_long_counts(self, letters: np.ndarray, times: float, counts: np.ndarray) -> None:
        """Add the pieces expected in one long word; only the values between stretches are kept for the way back."""
        borders = [self._edge()]
        for at in range(0, len(letters), STRETCH):
            arcs = self._stretch(letters, at)
            borders.append(self._forward_stretch(arcs, borders[-1])[len(arcs) :])
        total = borders.pop()[0]
        following = self._edge()
        for at in reversed(range(0, len(letters), STRETCH)):
            arcs = self._stretch(letters, at)
            prefix = self._forward_stretch(arcs, borders.pop())
            suffix = np.concatenate([np.full(len(arcs), -np.inf), following])
            for start in reversed(range(len(arcs))):
                ends, pieces = arcs[start]
                through = suffix[ends] + self.log_scores[pieces]
                suffix[start] = np.logaddexp.reduce(through)
                counts[pieces] += times * np.exp(prefix[start] + through - total)
            following = suffix[: self.longest]

    def _forward(self, letters: np.ndarray, arcs: list) -> np.ndarray:
        """Log probability of every prefix, over all its segmentations."""
        prefix = np.full((letters.shape[1] + 1, len(letters)), -np.inf)
        prefix[0] = 0.0
        for start, end, rows, pieces in arcs:
            prefix[end, rows] = np.logaddexp(prefix[end, rows], prefix[start, rows] + self.log_scores[pieces])
        return prefix

    def log_probabilities(self, words: list[bytes]) -> np.ndarray:
        """Natural log of every word's marginal probability."""
        total = np.full(len(words), self.log_scores[STOP])
        for numbers, letters in self._blocks(words):
            total[numbers] += self._forward(letters, self._arcs(letters))[-1]
        for i, letters in self._long(words):
            total[i] += self._long_log_probability(letters)
        return total

    def expected_counts(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often every piece is expected in the words, each of which occurs ``times`` times."""
        counts = np.zeros(len(self.log_scores))
        counts[STOP] = times.sum()
        for i, letters in self._long(words):
            self._add_long_counts(letters, times[i], counts)
        for numbers, letters in self._blocks(words):
            arcs = list(self._arcs(letters))
            prefix = self._forward(letters, arcs)
            suffix = np.full_like(prefix, -np.inf)
            suffix[-1] = 0.0
            for start, end, rows, pieces in reversed(arcs):
                through = suffix[end, rows] + self.log_scores[pieces]
                suffix[start, rows] = np.logaddexp(suffix[start, rows], through)
                share = np.exp(prefix[start, rows] + through - prefix[-1, rows])
                counts += np.bincount(pieces, share * times[numbers[rows]], len(counts))
        return counts
