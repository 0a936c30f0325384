"""Find benchmark passages in documents by counting shared q-grams, then aligning.

An occurrence of an item of m characters with at most k edits shares at least m + 1 - q(k + 1)
q-grams with it, and all of them lie on at most k + 1 neighbouring diagonals (place in the text
minus place in the item). So q-gram hits are counted in overlapping bands of diagonals, and only
bands that reach the bound are verified by an alignment that stays inside the band.

Texts are compared by their letters and digits alone: white space, punctuation and the case of
ASCII letters don't hide a passage. Lengths are counted in UTF-8 bytes of what is left. Short items are
found only without edits and as whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.texts import measure_texts

Q = 10
EDITS = 0.06  # of an item's length
LEAST = 30  # items with fewer letters and digits must occur without edits, as whole words
INDEX_BYTES = 8_000_000  # of benchmark text in one index; a larger benchmark is searched for in several passes
FIELDS = "matches array<struct<item_id: long, edits: int, start: long, n_chars: long>>"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_PLAIN = np.zeros(256, bool)
_PLAIN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_IN_WORD = _PLAIN & (np.arange(256) < 128)


def _plain(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded letters and digits, the place of each in data, and each text's bounds among them."""
    at = np.flatnonzero(_PLAIN[data])
    return _FOLD[data[at]], at, np.searchsorted(at, bounds)


def _grams(plain: np.ndarray, q: int = Q) -> np.ndarray:
    starts = np.arange(max(0, len(plain) - q + 1))
    return W.span_hash(W.prefix_hash(plain, fold_case=False), starts, starts + q)


def _whole_words(data: np.ndarray, first: np.ndarray, last: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether no word goes on before the first or after the last byte of each place, within [low, high)."""
    before = (first > low) & _IN_WORD[data[first - 1]] & _IN_WORD[data[first]]
    after = (last + 1 < high) & _IN_WORD[data[np.minimum(last + 1, len(data) - 1)]] & _IN_WORD[data[last]]
    return ~(before | after)


class PassageIndex:
    """The q-grams of benchmark items, ready to be sent to tasks."""

    def __init__(self, items: list[tuple[int, str]]):
        plain = [(i, _plain(np.frombuffer(t.encode(), np.uint8), np.zeros(1, int))[0]) for i, t in items]
        self.words: dict[int, dict[int, list[int]]] = {}  # items too short for a q-gram: ids by length and hash
        for i, p in plain:
            if 0 < len(p) < Q:
                self.words.setdefault(len(p), {}).setdefault(int(_grams(p, len(p))[0]), []).append(i)
        plain = [(i, p) for i, p in plain if len(p) >= Q]
        self.ids, self.items = [i for i, _ in plain], [p for _, p in plain]
        self.length = np.array([len(p) for p in self.items], np.int64)
        # never so many edits that the lemma asks for no common q-gram
        self.edits = np.minimum((self.length * EDITS).astype(np.int64), (self.length - Q) // Q)
        self.edits[self.length < LEAST] = 0
        self.least = self.length + 1 - Q * (self.edits + 1)
        grams = np.concatenate([_grams(p) for p in self.items] or [np.zeros(0, np.uint64)])
        order = np.argsort(grams)
        self.grams, first = np.unique(grams[order], return_index=True)
        self.first = np.append(first, len(grams))
        self.item = np.repeat(np.arange(len(self.items)), self.length - Q + 1)[order]
        self.place = np.concatenate([np.arange(n - Q + 1) for n in self.length] or [np.zeros(0, np.int64)])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.grams >> np.uint64(44)).astype(np.int64)] = True

    def candidates(self, plain: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(text, item, lowest diagonal) of every band that reaches the bound of the lemma."""
        grams = _grams(plain)
        at = np.flatnonzero(self.maybe[(grams >> np.uint64(44)).astype(np.int64)])
        slot = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        true = self.grams[slot] == grams[at]
        at, slot = at[true], slot[true]
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + Q <= bounds[text + 1]
        at, slot, text = at[inside], slot[inside], text[inside]
        n = self.first[slot + 1] - self.first[slot]
        post = np.arange(n.sum()) + np.repeat(self.first[slot] - np.cumsum(n) + n, n)
        item, text = self.item[post], np.repeat(text, n)
        width = self.edits[item] + 1
        zero = len(plain) + int(self.length.max()) + int(width.max(initial=0))  # keeps bands positive
        band = (np.repeat(at, n) - self.place[post] + zero) // width
        size = len(plain) + zero + 2
        # every window is two bands wide and starts at every band, so any width neighbouring diagonals lie in one
        bands, hits = np.unique((text * len(self.ids) + item) * size + band, return_counts=True)
        found, window = np.unique(np.concatenate((bands, bands - 1)), return_inverse=True)
        count = np.bincount(window, np.concatenate((hits, hits)), len(found))
        which = found // size
        enough = count >= self.least[which % len(self.ids)]
        for k, w in zip(found[enough].tolist(), which[enough].tolist()):
            i = w % len(self.ids)
            yield w // len(self.ids), i, (k % size) * (int(self.edits[i]) + 1) - zero


    def word_places(self, plain: np.ndarray) -> Iterator[tuple[np.ndarray, int, dict[int, list[int]], np.ndarray]]:
        """(places, length, ids by hash, hash at each place) of items shorter than a q-gram."""
        for n, ids in self.words.items():
            grams = _grams(plain, n)
            at = np.flatnonzero(np.isin(grams, np.array(list(ids), np.uint64)))
            yield at, n, ids, grams[at]


def banded_distance(item: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int]:
    """Fewest edits that turn the item into a part of the text, and that part's end.

    Only places whose diagonal is in [low, low + width) are looked at; places outside the text
    match nothing.
    """
    padded = np.concatenate((np.zeros(width + len(item) + 1, np.uint8), text, np.zeros(width + len(item) + 1, np.uint8)))
    start = low + width + len(item) + 1
    start = min(max(start, 0), len(padded) - width - len(item))
    step = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, c in enumerate(item.tolist()):
        new = cost + (padded[start + i : start + i + width] != c)
        new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(new - step) + step
    best = int(cost.argmin())
    return int(cost[best]), low + best + len(item)


def _finder(index: PassageIndex, words: bool = True) -> Callable[[np.ndarray, np.ndarray], dict]:
    """Finds the items of an index; those shorter than a q-gram only if ``words``."""
    chars = lambda data, a, b: int(np.count_nonzero((data[a:b] & 0xC0) != 0x80))

    def find(data: np.ndarray, bounds: np.ndarray) -> dict:
        plain, places, at = _plain(data, bounds)
        found: list[dict] = [{} for _ in bounds[1:]]
        for t, i, low in index.candidates(plain, at) if index.ids else ():
            item, most = index.items[i], int(index.edits[i])
            text = plain[at[t] : at[t + 1]]
            edits, end = banded_distance(item, text, low - int(at[t]) - most, 4 * most + 3)
            if edits <= most and (i not in found[t] or edits < found[t][i]["edits"]):
                first, last = places[at[t] + max(0, end - len(item))], places[at[t] + min(end, len(text)) - 1]
                if len(item) >= LEAST or _whole_words(data, first, last, bounds[t], bounds[t + 1]):
                    found[t][i] = {"item_id": index.ids[i], "edits": edits, "start": chars(data, bounds[t], first), "n_chars": chars(data, first, last + 1)}
        for start, n, ids, grams in index.word_places(plain) if words else ():
            text = np.searchsorted(at, start, "right") - 1
            inside = start + n <= at[text + 1]
            start, text, grams = start[inside], text[inside], grams[inside]
            first, last = places[start], places[start + n - 1]
            whole = _whole_words(data, first, last, bounds[text], bounds[text + 1])
            first, last, text, grams = first[whole], last[whole], text[whole], grams[whole]
            order = np.lexsort((first, grams, text))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(text[order]) != 0) | (grams[order][1:] != grams[order][:-1])
            for k in order[new].tolist():  # the first place in each text
                t, a, b = int(text[k]), first[k], last[k] + 1
                for i in ids[int(grams[k])]:
                    found[t]["word", i] = {"item_id": i, "edits": 0, "start": chars(data, bounds[t], a), "n_chars": chars(data, a, b)}
        return {"matches": [list(x.values()) for x in found]}
    return find


def _indexes(benchmark: DataFrame, item_id: str, item: str) -> Iterator[PassageIndex]:
    """Indexes of at most about INDEX_BYTES each, over all items."""
    items = benchmark.select(F.col(item_id).cast("long").alias("i"), F.col(item).alias("t")).where("i IS NOT NULL AND t IS NOT NULL")
    parts = int((items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // INDEX_BYTES) + 1
    for part in range(parts):
        yield PassageIndex([tuple(r) for r in items.where(F.pmod(F.xxhash64("i", "t"), F.lit(parts)) == part).distinct().collect()])


def find_passages(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item: str = "text") -> DataFrame:
    """``id, item_id, edits, start, n_chars``: each benchmark item that a document holds, with its best place.

    Null and empty texts hold nothing; rows of the benchmark without id or text are not looked for.
    Repeated documents are each reported. ``start`` counts characters of the document from 0.
    """
    found = [
        measure_texts(docs, text, [id], _finder(index), FIELDS).select(F.col(f"row.{id}").alias(id), F.inline("matches"))
        for index in _indexes(benchmark, item_id, item)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, unchanged.

    Items with fewer than ``Q`` letters and digits, such as "yes" or "Paris", drop no document.
    """
    for index in _indexes(benchmark, item_id, item):
        docs = measure_texts(docs, text, docs.columns, _finder(index, words=False), FIELDS).where("size(matches) = 0").select("row.*")
    return docs


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_passages(docs, benchmark)
