"""Periodic runs: stretches in which the same few words repeat over and over.

Every run has a Lyndon root, a period that is smaller than all its rotations,
and that is the longest Lyndon word from its first word on.  Each place of a
text thus gives one candidate for each order of words, which is extended to both
sides as far as words one period apart agree.  Suffix trees of the text and of
its reversal tell how far that is: two suffixes agree for the string depth of
their leaves' lowest common ancestor, a minimum over the Euler tour.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.text import map_batches, utf8

FOUND = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
BLOCK = 1 << 20  # words that are searched together


def suffix_tree(text: list[int]) -> tuple[dict[int, int], int, list[int], list[int]]:
    """Ukkonen's suffix tree of a text whose last symbol is unique.

    Returns the children by node * width + first symbol, that width, and where
    the edge into each node starts and stops.  Node 0 is the root.
    """
    width, n = max(text) + 1, len(text)
    start, stop, link, child = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(text):
        waiting, last = waiting + 1, 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            into = child.get(key)
            if into is None:
                child[key] = len(start)
                tail = node
            else:
                size = stop[into] - start[into]
                if length >= size:
                    edge, length, node = edge + size, length - size, into
                    continue
                split = start[into] + length
                if text[split] == symbol:
                    if last:
                        link[last] = node
                    length += 1
                    break
                tail = child[key] = len(start)
                start.append(start[into])
                stop.append(split)
                link.append(0)
                start[into] = split
                child[tail * width + text[split]] = into
                child[tail * width + symbol] = len(start)
            start.append(i)
            stop.append(n)
            link.append(0)
            if last:
                link[last] = tail
            last = tail if into is not None else 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length, edge = length - 1, i - waiting + 1
    return child, width, start, stop


class CommonPrefixes:
    """How long suffixes of a text agree, for any pairs at once, and the suffixes' order."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        child, width, start, stop = suffix_tree([*(text + 1).tolist(), 0])
        keys = np.fromiter(child, np.int64, len(child))
        order = np.argsort(keys)[::-1]  # a stack takes the smallest child last
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        cuts = np.searchsorted(-keys[order], -(np.arange(len(start) + 1) * width) + 1)
        first, end = cuts[1:].tolist(), cuts[:-1].tolist()
        tour, leaf, depth = [], [0] * (n + 1), [0] * len(start)
        self.order = []  # suffixes from the smallest to the greatest
        stack = [0]
        while stack:
            at = stack.pop()
            if at < 0:  # back at a node between two of its children
                tour.append(depth[~at])
            elif first[at] == end[at]:
                suffix = n + 1 - depth[at]
                leaf[suffix] = len(tour)
                self.order.append(suffix)
            else:
                for i in range(first[at], end[at]):
                    into = below[i]
                    depth[into] = depth[at] + stop[into] - start[into]
                    if i > first[at]:
                        stack.append(~at)
                    stack.append(into)
        self.leaf = np.array(leaf)
        self.lowest = [np.array(tour, np.int32)]  # minima over 1, 2, 4, ... steps of the tour
        while len(self.lowest[-1]) > 1 << (len(self.lowest) - 1):
            half = 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Words on which the suffixes from ``one`` and from ``other`` agree; they must differ."""
        a, b = self.leaf[one], self.leaf[other]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level, found = np.frexp(b - a)[1] - 1, np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            table = self.lowest[k]
            found[at] = np.minimum(table[a[at]], table[b[at] - (1 << int(k))])
        return found


def next_below(rank: list[int]) -> list[int]:
    """For every place the next one with a smaller value; the length if there is none."""
    found, open_places = [len(rank)] * len(rank), []
    for i, value in enumerate(rank):
        while open_places and rank[open_places[-1]] > value:
            found[open_places.pop()] = i
        open_places.append(i)
    return found


def periodic_runs(text: np.ndarray, times: int, least: int) -> np.ndarray:
    """(start, length, period) of all runs of ``least`` symbols and ``times`` periods or more, three at least."""
    n = len(text)
    ahead, back = CommonPrefixes(text), CommonPrefixes(text[::-1])
    rank = np.empty(n + 1, np.int64)
    rank[ahead.order] = np.arange(n + 1)
    found = []
    for sign in (1, -1):  # the order of words, and its reverse
        i, j = np.arange(n), np.array(next_below((sign * rank[:n]).tolist()))
        right = ahead.common(i, j)
        left = back.common(n - i, n - j)
        found.append(np.stack([i - left, j + right - i + left, j - i], 1))
    found = np.concatenate(found)
    found = np.unique(found[found[:, 1] >= np.maximum(least, times * found[:, 2])], axis=0)
    # At the text's end the reversed order also meets multiples of a run's period, for the same stretch.
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(1))] if len(found) else found


def recurring(word: np.ndarray, text: np.ndarray, times: int, least: int) -> np.ndarray:
    """(start, end) of the stretches that can hold runs; the others have none.

    In a run of period q each word but the last q comes again within q words.  So
    for a period from c / 2 to c, only stretches count in which all words do so
    within c, and which are long enough for all but one of its periods.
    """
    n = len(word)
    order = np.lexsort((np.arange(n), word, text))
    gap = np.full(n, n + 1)
    same = (word[order[1:]] == word[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]
    mark, longest, c = np.zeros(n + 1, np.int64), int(np.bincount(text).max(initial=0)), 1
    while c < 2 * longest:
        edge = np.flatnonzero(np.diff(np.concatenate([[False], gap <= c, [False]])))
        first, end = edge[::2], edge[1::2]
        long = end - first >= max((times - 1) * (c // 2 + 1), least - c)
        np.add.at(mark, first[long], 1)
        np.subtract.at(mark, np.minimum(end[long] + c, n), 1)
        c *= 2
    inside = np.cumsum(mark[:-1]) > 0
    inside_text = np.diff(text, prepend=-1) != 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    cuts = np.union1d(edge, np.flatnonzero(inside_text & inside))
    return np.array([(a, b) for a, b in zip(cuts, np.append(cuts[1:], n)) if a < n and inside[a]], np.int64).reshape(-1, 2)


def search(texts: list[bytes], times: int, least: int) -> list[tuple[np.ndarray, bytes, int]]:
    """Runs, collapsed text and number of words of some texts."""
    split = [t.split() for t in texts]
    sizes = np.array([len(w) for w in split])
    ends = np.cumsum(sizes)
    word = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs: dict[int, list[np.ndarray]] = {}
    for a, b in recurring(word, owner, times, least):
        symbols = np.unique(word[a:b], return_inverse=True)[1]
        found = periodic_runs(symbols, times, least)
        if len(found):
            found[:, 0] += a - (ends[owner[a]] - sizes[owner[a]])
            runs.setdefault(int(owner[a]), []).append(found)
    result = []
    for k, words in enumerate(split):
        found = np.concatenate(runs[k]) if k in runs else np.zeros((0, 3), np.int64)
        if len(found):
            found = found[np.lexsort((found[:, 2], found[:, 0]))]
            step = np.zeros(len(words) + 1, np.int64)
            np.add.at(step, found[:, 0] + found[:, 2], 1)
            np.subtract.at(step, found[:, 0] + found[:, 1], 1)
            words = [w for w, gone in zip(words, (np.cumsum(step[:-1]) > 0).tolist()) if not gone]
        result.append((found, b" ".join(words), int(sizes[k])))
    return result


def find_runs(docs: DataFrame, times: int = 4, least: int = 6) -> DataFrame:
    """doc_id, n_words, all runs and the collapsed text of every document.

    A run is a stretch of words with smallest period q that repeats it
    ``times`` times or more (3 at least), has ``least`` words or more, and can't
    be made longer; runs come by start, then period.  The collapsed text keeps
    the first period of each run and drops its other words, whichever run they
    are in; the words left are joined by one space.  NULL and blank texts have no
    words and no runs.  Repeated rows repeat; rows without a doc_id are treated
    like others.  Other columns are ignored.
    """
    if times < 3:
        raise ValueError("runs of fewer than three periods are not searched for")

    def find(batches):
        for batch in batches:
            texts, first, size = utf8(batch, "text"), 0, 0
            for i, text in enumerate(texts):
                size += len(text) // 4
                if size < BLOCK and i + 1 < len(texts):
                    continue
                found = search(texts[first:i + 1], times, least)
                rows = np.concatenate([f for f, _, _ in found])
                offsets = np.concatenate([[0], np.cumsum([len(f) for f, _, _ in found])]).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(rows[:, c]) for c in range(3)], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(found)), pa.array([n for _, _, n in found], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array([t for _, t, _ in found], pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "text"])
                first, size = i + 1, 0

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), find, FOUND)
