"""Periodic runs of words, found through a run-length grammar of the text.

Repeated menus, looping generators and copied table rows leave stretches in
which every word equals the one a fixed distance before it.  Each such stretch
is found whole, with its smallest period, and can be cut to its first period.

The words are recompressed: equal neighbours become one block symbol, then
chosen pairs become one symbol, in turn until one symbol is left.  Equal
stretches of text get equal symbols, so the longest common extension of two
positions takes a few comparisons per level.  Every run of period ``q`` covers
a point of a grid of step ``q``; extending each grid point to both sides gives
the run's exact borders.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cairn.llm.words import mix, slices

#: Words of the shortest run; a run also holds its period at least twice.
LEAST = 12
#: Grid points that are examined at once, at first and at most.
_CHUNKS = 1 << 17, 1 << 21
#: Runs from this length on spare the grid points of their multiple periods.
_LONG = 1 << 10


class Grammar:
    """Levels of a recompressed sequence that ends with a symbol of its own."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []  # (symbols, start of each parent, parent of each start or -1, is it a block level)
        while len(symbols) > 1:
            for blocks in (True, False):
                first = np.ones(len(symbols), dtype=bool)
                if blocks:
                    first[1:] = symbols[1:] != symbols[:-1]
                else:  # a left symbol joins a right symbol behind it
                    left = (mix(symbols.astype(np.uint64) + np.uint64(len(self.levels))) & np.uint64(1)).astype(bool)
                    first[1:] = ~(left[:-1] & ~left[1:])
                starts = np.flatnonzero(first)
                second = np.diff(starts, append=len(symbols))  # of a block: its length
                if not blocks:
                    second = np.where(second == 2, symbols[np.minimum(starts + 1, len(symbols) - 1)] + 1, 0)
                up = np.full(len(symbols), -1)
                up[starts] = np.arange(len(starts))
                self.levels.append((symbols, starts, up, blocks))
                # Below 2**31 symbols a level, both parts fit one key.
                symbols = np.unique(symbols[starts] << 32 | second, return_inverse=True)[1]
        self.top = symbols

    def extend(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols from ``x`` on equal those from ``y`` on (``x != y``)."""
        begin, x, y = x, x.copy(), y.copy()
        stopped, active = [], np.arange(len(x))
        for symbols, starts, up, blocks in self.levels:
            a, b = x[active], y[active]
            same = symbols[a] == symbols[b]
            stopped.append(active[~same])
            active, a, b = active[same], a[same], b[same]
            inside = np.flatnonzero((up[a] < 0) | (up[b] < 0))  # not both at the start of a parent
            if len(inside):
                step, uneven = self._common(starts, len(symbols), blocks, a[inside], b[inside])
                a[inside] += step
                b[inside] += step
                x[active], y[active] = a, b
                halted = np.zeros(len(active), dtype=bool)
                halted[inside[uneven]] = True
                stopped[-1] = np.concatenate([stopped[-1], active[halted]])
                active, a, b = active[~halted], a[~halted], b[~halted]
            x[active], y[active] = up[a], up[b]
            if not len(active):
                break
        # Each query differs at its present symbols; find the difference one level deeper.
        falling = active
        for (symbols, starts, _, blocks), met in zip(self.levels[len(stopped) - 1 :: -1], stopped[::-1]):
            if len(falling):
                a, b = starts[x[falling]], starts[y[falling]]
                same = np.flatnonzero(symbols[a] == symbols[b])
                step, _ = self._common(starts, len(symbols), blocks, a[same], b[same])
                a[same] += step
                b[same] += step
                x[falling], y[falling] = a, b
            falling = np.concatenate([falling, met])
        return x - begin

    @staticmethod
    def _common(starts, size, blocks, a, b):
        """Steps that equal symbols take together, and whether they part there."""
        if not blocks:
            return np.ones(len(a), dtype=np.int64), np.zeros(len(a), dtype=bool)
        ends = np.append(starts[1:], size)
        left = ends[np.searchsorted(starts, a, side="right") - 1] - a
        right = ends[np.searchsorted(starts, b, side="right") - 1] - b
        return np.minimum(left, right), left != right


def _grid(sizes: np.ndarray, bounds: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, position and period of every grid point, in bounded parts.

    Words ``q`` apart are equal at ``max(q, least - q)`` or more consecutive
    places of a run, so one grid point lies on them.
    """
    periods = sizes // 2
    text = np.repeat(np.arange(len(sizes)), periods)
    q = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = np.maximum(q, least - q)
    count = (sizes[text] - q + step - 1) // step
    ends = np.cumsum(count)
    at, (chunk, most) = 0, _CHUNKS
    while at < len(text):
        base = ends[at] - count[at]
        to = max(at + 1, int(np.searchsorted(ends, base + chunk, side="right")))
        chunk = min(2 * chunk, most)
        n = count[at:to]
        owner = np.repeat(np.arange(at, to), n)
        place = np.arange(len(owner)) - np.repeat(ends[at:to] - n - base, n)
        yield text[owner], bounds[text[owner]] + place * step[owner], q[owner]
        at = to


def _stretches(rows: np.ndarray) -> np.ndarray:
    """One row for each stretch: multiples of a period give the same one."""
    rows = rows[np.lexsort(rows.T[::-1])]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    return rows[new]


def find_runs(words: np.ndarray, bounds: np.ndarray, least: int = LEAST) -> np.ndarray:
    """Every run of every text as rows of text, start, length and period.

    ``words`` holds the word numbers of all texts and ``bounds`` where each
    text begins, with one more entry for the end.  Rows are sorted.
    """
    sizes = np.diff(bounds)
    padded = np.concatenate([words, [-1, -2, -3, -4]])
    found, touched, forward, backward, shift = [np.zeros((0, 4), np.int64)], None, None, None, None
    # The last long run found over each word: its number and its period.
    cover, cover_period, covers = np.zeros(len(words), np.int32), np.ones(len(words), np.int32), 0
    for text, i, q in _grid(sizes, bounds, least):
        some = np.flatnonzero(padded[i] == padded[i + q])
        text, i, q = text[some], i[some], q[some]
        # Six or more equal places in a row: three of them lie ahead or behind.
        need = min(3, (least // 2 + 1) // 2)
        ahead, behind = np.ones(len(i), bool), np.ones(len(i), bool)
        for k in range(1, need):
            ahead &= padded[i + k] == padded[i + q + k]
            behind &= padded[i - k] == padded[i + q - k]
        some = ahead | behind
        if covers:  # both points in one run whose period divides q: the same run again
            some &= (cover[i] == 0) | (cover[i] != cover[i + q]) | (q % cover_period[i] != 0)
        text, i, q = text[some], i[some], q[some]
        if not len(i):
            continue
        here = np.unique(text)
        if touched is None or not np.array_equal(here, touched):
            touched, n = here, sizes[here]
            # Symbols of their own part the texts, so no extension leaves one.
            begins = np.cumsum(n + 1) - n
            shift = np.zeros(len(sizes), np.int64)
            shift[here] = begins - bounds[here]
            joined = np.arange(n.sum() + len(n) + 1) + words.max() + 1
            place = np.arange(n.sum()) + np.repeat(begins - (np.cumsum(n) - n), n)
            joined[place] = words[place - np.repeat(shift[here], n)]
            forward, backward = Grammar(joined), Grammar(joined[::-1].copy())
        x = i + shift[text]
        before = backward.extend(len(backward.levels[0][0]) - x - q, len(backward.levels[0][0]) - x)
        after = forward.extend(x, x + q)
        length = before + after + q
        long = length >= np.maximum(least, 2 * q)
        rows = np.stack([text, i - before - bounds[text], length, q], axis=1)[long]
        found.append(_stretches(rows))
        for t, start, size, period in found[-1][found[-1][:, 2] >= _LONG]:
            covers, span = covers + 1, slice(bounds[t] + start, bounds[t] + start + size)
            cover[span], cover_period[span] = covers, period
    rows = _stretches(np.concatenate(found))
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which words stay when each run is cut to its first period."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    return np.cumsum(change[:-1]) == 0


FIELDS = ["start", "length", "period"]
RUNS = ArrayType(StructType([StructField(name, LongType()) for name in FIELDS]))


def periodic_runs(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row.

    Words are parted by white space (ASCII) and compared as they stand.
    ``runs`` lists start, length and period of each maximal run of at least
    ``least`` words and two periods, by start, then period; ``collapsed`` is
    the text with only the first period of each run, its words joined by one
    space.  Null and empty texts have no runs and collapse to an empty text.
    Columns of these names are replaced.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, text)):
            numbers = defaultdict(itertools.count().__next__)
            texts = [(t.as_py() or "").encode().split() for t in part[text]]
            bounds = np.cumsum([0, *map(len, texts)])
            words = np.fromiter(map(numbers.__getitem__, itertools.chain.from_iterable(texts)), np.int64, bounds[-1])
            rows = find_runs(words, bounds, least)
            cuts = np.searchsorted(rows[:, 0], np.arange(len(texts) + 1))
            collapsed = []
            for own, begin, end in zip(texts, cuts, cuts[1:]):
                if end > begin:
                    own = itertools.compress(own, _kept(len(own), rows[begin:end]))
                collapsed.append(b" ".join(own).decode())
            runs = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(rows[:, k]) for k in (1, 2, 3)], FIELDS))
            yield pa.RecordBatch.from_arrays([*part.columns, runs, pa.array(collapsed, pa.string())],
                                             [*part.schema.names, "runs", "collapsed"])

    docs = docs.drop("runs", "collapsed")
    return docs.mapInArrow(add, StructType([*docs.schema, StructField("runs", RUNS), StructField("collapsed", StringType())]))
