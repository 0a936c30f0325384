"""Find passages that repeat themselves back to back, and keep each repeated unit once.

A run is a stretch of words in which every word equals the one a period before it, with the
smallest such period, as long as the text allows. Runs are found from the suffixes of a text in
order of their first words. Neighbouring suffixes are linked with the number of words that they
share, and the links are followed from the strongest to the weakest, as in Kruskal's method: each
unites two classes of suffixes, kept with their positions in order. Two positions that become
neighbours in a class, closer to each other than the words their suffixes share, begin a run if
the word before them differs.

Runs shorter than asked for can't arise from suffixes that share few words, so only places whose
next words stand at least twice in the text are sorted at all.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from tidewater.llm import words as W
from tidewater.llm.texts import measure_texts

FIELDS = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _least_shared(min_words: int, repeats: int) -> int:
    """The fewest words that two suffixes one period apart share in a run that counts."""
    return min(max(min_words - q, (repeats - 1) * q) for q in range(1, min_words + 1))


def _sort_suffixes(words: np.ndarray, places: np.ndarray, text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(positions in suffix order, rank of each position, class by the first ``depth`` words).

    ``places`` are the positions whose next ``depth`` words stand at least twice in their text, and
    ``words`` ends each text with a 0. The order is by text, then by the words' hashes. Sorting by
    doubled lengths needs the positions ``depth`` further on as well.
    """
    rank = np.full(len(words), -1, np.int64)
    at = np.union1d(places, places + depth)
    order = np.lexsort([*(words[at + k] for k in range(depth - 1, -1, -1)), text[at]])
    at = at[order]
    new = np.ones(len(at), bool)
    new[1:] = text[at[1:]] != text[at[:-1]]
    for k in range(depth):
        new[1:] |= words[at[1:] + k] != words[at[:-1] + k]
    rank[at] = np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
    first_class = rank.copy()
    open_ = at[~new | ~np.append(new[1:], True)]
    while len(open_):
        a, b = rank[open_], rank[open_ + depth]
        order = np.lexsort((b, a))
        open_, a, b = open_[order], a[order], b[order]
        group = np.append(True, a[1:] != a[:-1])
        new = group | np.append(True, b[1:] != b[:-1])
        here = np.arange(len(open_))
        first = np.maximum.accumulate(np.where(group, here, 0))
        rank[open_] = a + np.maximum.accumulate(np.where(new, here, 0)) - first
        open_ = open_[~new | ~np.append(new[1:], True)]
        depth *= 2
    sorted_ = np.empty(len(at), np.int64)
    sorted_[rank[at]] = at
    return sorted_, rank, first_class


def _shared_words(words: list, places: list, before: list, depth: int) -> list:
    """How many words the suffix at each place shares with the one before it in order; ``before`` is -1 where it is under ``depth``.

    The suffix one word further on shares at most one word less, so no word is compared twice.
    """
    shared, n, last = [], 0, -2
    for i, j in zip(places, before):
        n = max(n - 1, depth) if i == last + 1 else depth
        last = i
        if j < 0:
            n = 0
        else:
            while words[i + n] == words[j + n]:
                n += 1
        shared.append(n)
    return shared


def _seeds(sorted_: list, links: list, repeats: int) -> Iterator[tuple[int, int, int]]:
    """(position, period, shared words) of positions that become neighbours in a class, by falling number of shared words.

    ``links`` holds (rank, shared): the suffix of that rank and the one before it share so many words.
    """
    parent = list(range(len(sorted_)))
    members = [[i] for i in sorted_]

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for rank, shared in links:
        a, b = root(rank - 1), root(rank)
        if len(members[a]) < len(members[b]):
            a, b = b, a
        large, small = members[a], members[b]
        reach, before = shared // (repeats - 1), -1
        for n, i in enumerate(small, 1):
            k = bisect_left(large, i)
            if k and large[k - 1] != before and i - large[k - 1] <= reach:
                yield large[k - 1], i - large[k - 1], shared
            if k < len(large) and large[k] - i <= reach and (n == len(small) or small[n] > large[k]):
                yield i, large[k] - i, shared
            large.insert(k, i)
            before = i
        parent[b], members[b] = a, None


def find_runs(words: np.ndarray, bounds: np.ndarray, min_words: int = 6, repeats: int = 4) -> dict[int, list[tuple[int, int, int]]]:
    """{text: [(start, length, period)]}, sorted, from the words' hashes; texts without a run are absent."""
    depth = _least_shared(min_words, repeats)
    grams, at = W.shingles(words, bounds, depth, short=False)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    keys = W.mix(grams + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    if not again.any():
        return {}
    # each text is followed by a 0, which no other place of the text holds
    number = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds) + 1)
    padded = np.zeros(len(number) + depth + 1, np.uint64)
    padded[np.arange(len(words)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))] = words
    starts = bounds[:-1] + np.arange(len(bounds) - 1)
    found = np.flatnonzero(again)
    places = found - at[text[found]] + starts[text[found]]
    sorted_, rank, first_class = _sort_suffixes(padded, places, np.append(number, [len(bounds)] * (depth + 1)), depth)
    ranks = rank[places]
    before = sorted_[ranks - 1]
    before[(ranks == 0) | (first_class[before] != first_class[places])] = -1
    listed = padded.tolist()
    shared = np.array(_shared_words(listed, places.tolist(), before.tolist(), depth))
    order = np.argsort(-shared, kind="stable")
    order = order[shared[order] > 0]
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for i, period, n in _seeds(sorted_.tolist(), list(zip(ranks[order].tolist(), shared[order].tolist())), repeats):
        if n + period >= min_words and listed[i - 1] != listed[i + period - 1]:
            runs.setdefault(int(number[i]), []).append((i - int(starts[number[i]]), n + period, period))
    return {t: sorted(r) for t, r in runs.items()}


def _collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words, one space between them, without those that a run only repeats."""
    words = text.split()
    if runs:
        depth = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            depth[start + period] += 1
            depth[start + length] -= 1
        words = compress(words, (np.cumsum(depth) == 0).tolist())
    return b" ".join(words)


def collapse_runs(docs: DataFrame, columns: list[str], text: str = "text", min_words: int = 6, repeats: int = 4) -> DataFrame:
    """``row`` (the given columns), ``runs`` and the ``collapsed`` text of every document.

    Words are what white space separates, compared exactly and numbered from 0. A run is at least
    ``min_words`` words and ``repeats`` (2 or more) periods long; runs are sorted by start, then period.
    A word is dropped from the collapsed text if a run holds it after its first period. Null, empty and
    blank texts have no runs and collapse to an empty text. Repeated rows are treated alike.
    """
    def measure(data: np.ndarray, bounds: np.ndarray) -> dict:
        found = find_runs(*W.word_hashes(data, bounds, fold_case=False), min_words, repeats)
        raw, ends = data.tobytes(), bounds.tolist()
        return {
            "runs": [[{"start": s, "length": n, "period": p} for s, n, p in found.get(t, ())] for t in range(len(ends) - 1)],
            "collapsed": [_collapse(raw[a:b], found.get(t, ())) for t, (a, b) in enumerate(zip(ends, ends[1:]))],
        }

    return measure_texts(docs, text, columns, measure, FIELDS)
