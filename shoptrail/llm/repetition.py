"""Periodic runs of words in a text: loops, repeated lines and stuck generators.

A run is a stretch of words that repeats with some smallest period, at least
four times over and at least six words long, and that no neighbouring word
continues. Its words occur at least ``REPEATS`` times each within it. So a text
is first split at every word that is rarer than that in its segment, and the
parts are split again until no rare word is left. Only what survives is scanned
lag by lag for words that equal the word one period further on.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPEATS = 4
SHORTEST = 6
# Words that are compared per period in the first pass over long lags.
PROBES = 8
BYTES_AT_ONCE = 4 << 20

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def split_at_rare_words(words: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that can lie in a run, and the segment of each, numbered by position.

    ``words`` holds word numbers and ``of`` the text that each belongs to.
    """
    at, segment = np.arange(len(words)), of
    while len(at):
        _, which, count = np.unique(segment * (words.max() + 1) + words[at], return_inverse=True, return_counts=True)
        common = count[which] >= REPEATS
        kept, group = at[common], segment[common]
        opens = np.ones(len(kept), bool)
        opens[1:] = (np.diff(kept) != 1) | (np.diff(group) != 0)
        number = np.cumsum(opens) - 1
        long = np.bincount(number, minlength=1)[number] >= SHORTEST
        stable = len(kept) == len(at) and long.all()
        at, segment = kept[long], np.unique(number[long], return_inverse=True)[1]
        if stable:
            break
    return at, segment


def _stretches(same: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every unbroken stretch of at least ``least`` true values."""
    breaks = np.flatnonzero(~same)
    first, last = np.append(0, breaks + 1), np.append(breaks, len(same)) - 1
    long = last - first + 1 >= least
    return first[long], last[long]


def scan_lags(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """All runs as rows ``(start, length, period)``; ``start`` indexes ``words``.

    Segments are laid out longest first, with a mark between them that equals
    nothing, so each lag looks only at segments that are long enough for it. For
    a long lag every eighth of a period is compared first. A run shows there as
    an unbroken stretch, and only such stretches are compared word by word, so
    the work grows little faster than the number of words.
    """
    size = np.bincount(segment)
    order = np.argsort(-size, kind="stable")
    start_of = np.searchsorted(segment, order)
    laid = np.cumsum(size[order] + 1) - size[order] - 1
    line = -1 - np.arange(len(words) + len(size))
    source = np.zeros(len(line), np.int64)
    for to, start, n in zip(laid.tolist(), start_of.tolist(), size[order].tolist(), strict=True):
        line[to : to + n] = words[start : start + n]
        source[to : to + n] = np.arange(start, start + n)
    ends = laid + size[order]
    covering = np.full(len(line), -1)
    found: list[tuple[int, int, int]] = []
    for lag in range(1, int(size.max(initial=0)) // REPEATS + 1):
        end = int(ends[np.searchsorted(-size[order], -REPEATS * lag, side="right") - 1])
        least = max(SHORTEST - lag, (REPEATS - 1) * lag)
        step = max(1, lag // PROBES)
        firsts, lasts = _stretches(line[: end - lag : step] == line[lag:end:step], least // step)
        for first, last in zip((firsts * step).tolist(), (lasts * step).tolist(), strict=True):
            known = found[covering[first]] if covering[first] >= 0 else (0, 0, 1)
            if lag % known[2] == 0 and last + lag < known[0] + known[1]:
                continue  # a multiple of that run's period
            low, high = max(0, first - step + 1), min(end - lag, last + step)
            for a, b in zip(*_stretches(line[low:high] == line[low + lag : high + lag], least), strict=True):
                run = (low + int(a), int(b - a) + 1 + lag, lag)
                covering[run[0] : run[0] + run[1]] = len(found)
                found.append(run)
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs[:, 0] = source[runs[:, 0]]
    return runs[np.sort(np.unique(runs[:, :2], axis=0, return_index=True)[1])]  # of one stretch the smallest period


def runs_of(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts at once: the text of each, and ``(start, length, period)``.

    Sorted by text, start and period.
    """
    number: dict[bytes, int] = {}
    words = np.array([number.setdefault(w, len(number)) for text in texts for w in text], np.int64)
    sizes = np.array([len(text) for text in texts])
    of = np.repeat(np.arange(len(texts)), sizes)
    at, segment = split_at_rare_words(words, of)
    runs = scan_lags(words[at], segment)
    place = at[runs[:, 0]]
    runs[:, 0] = place - (np.cumsum(sizes) - sizes)[of[place]]
    order = np.lexsort((runs[:, 2], runs[:, 0], of[place]))
    return of[place][order], runs[order]


def without_repeats(text: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and the first period of each run, joined by one space."""
    if not len(runs):
        return b" ".join(text)
    covered = np.zeros(len(text) + 1, np.int64)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(compress(text, (np.cumsum(covered[:-1]) == 0).tolist()))


def _parts(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Row ranges that hold some megabytes of text each, one row at least."""
    part = np.cumsum([len(text) for text in texts]) // BYTES_AT_ONCE
    starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist()
    return zip(starts, [*starts[1:], len(texts)], strict=True)


def periodic_runs(df: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document with its runs and its text without the repeats.

    Words are cut at ASCII white space and compared exactly. Returns ``doc_id``,
    ``runs`` (``start`` as a word number from 0, ``length`` and ``period``; sorted
    by start, then period) and ``collapsed``, the words left when each run keeps
    only its first period, joined by one space. Runs may overlap. Null and empty
    texts have no runs and an empty ``collapsed``; repeated rows stay; other
    columns are left out. Every document is read whole, by itself.
    """
    id_type = df.schema[doc_id].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [t or b"" for t in batch.column(1).to_pylist()]
            for start, stop in _parts(whole):
                texts = [text.split() for text in whole[start:stop]]
                of, runs = runs_of(texts)
                ends = np.searchsorted(of, np.arange(len(texts) + 1))
                columns = [pa.array(column) for column in runs.T.copy()]
                listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
                collapsed = [without_repeats(text, runs[a:b]) for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), listed, pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    slim = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("binary").alias("text"))
    return slim.mapInArrow(find, f"doc_id {id_type}, runs {RUNS}, collapsed string")
