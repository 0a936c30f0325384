"""Toxicity scores from a small recurrent network that reads a text in overlapping windows.

A word enters the network as two numbers: how much more often the word itself, and the most telling
run of letters inside it, are found in toxic than in other texts. The second one covers endings and
compounds that were never seen. A gated recurrent network reads each window of words in both
directions, attention pools its states, and a text scores as high as its worst window.

Words without evidence enter as zeros, so all windows made of such words alone have one and the
same score, which is computed once. Every other window goes through the network.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.texts import measure_texts
from tidewater.session import shared_folder

WINDOW = 32  # words; windows start at every half
LETTERS = 5  # length of the runs of letters inside words
TRAINING_TEXTS = 6000  # of each label, about: half to find evidence, half to train the network
HIDDEN = 6

_OTHER = np.ones(256, bool)
_OTHER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_RUN = np.uint64(0x5851F42D4C957F2D)  # tells hashes of runs from those of words


def _features(data: np.ndarray, bounds: np.ndarray):
    """Hashes of words, their bounds by text, and hashes of runs of letters with the word each is in."""
    starts, ends, words = W.word_spans(data, bounds, _OTHER)
    prefix = W.prefix_hash(data, fold_case=True)
    room = np.maximum(ends - starts - LETTERS + 1, 0)
    word = np.repeat(np.arange(len(starts)), room)
    at = np.arange(room.sum()) + np.repeat(starts - np.cumsum(room) + room, room)
    return W.span_hash(prefix, starts, ends), words, W.span_hash(prefix, at, at + LETTERS) ^ _RUN, word


def _seen(data: np.ndarray, bounds: np.ndarray) -> dict:
    """All distinct features of each text, and a mark that near copies mostly share."""
    hashes, words, runs, word = _features(data, bounds)
    text = np.searchsorted(words, word, "right") - 1
    phrases, at = W.shingles(hashes, words, 4)
    found, mark = [], []
    for t in range(len(bounds) - 1):
        own = runs[np.searchsorted(text, t) : np.searchsorted(text, t, "right")]
        found.append(np.unique(np.concatenate((hashes[words[t] : words[t + 1]], own))).view(np.int64))
        mark.append(int(phrases[at[t] : at[t + 1]].min(initial=np.uint64(2**64 - 1)) >> np.uint64(1)))
    return {"features": found, "mark": mark}


class Evidence:
    """Weights of the features that point to a toxic text."""

    def __init__(self, weights: dict[int, float]):
        keys = np.array(list(weights), np.int64).view(np.uint64)
        order = np.argsort(keys)
        self.keys, self.weights = keys[order], np.array(list(weights.values()), np.float32)[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of known features and their weights."""
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(44)).astype(np.int64)])
        if not len(at):
            return at, np.zeros(0, np.float32)
        slot = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        known = self.keys[slot] == hashes[at]
        return at[known], self.weights[slot[known]]

    def windows(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of every window with evidence, the text of each, and each text's number of windows."""
        hashes, words, runs, word = _features(data, bounds)
        x = np.zeros((len(hashes) + 1, 2), np.float32)  # the last row stands for places after a text's end
        at, weight = self.find(hashes)
        x[at, 0] = weight
        at, weight = self.find(runs)
        np.maximum.at(x[:, 1], word[at], weight)
        step, n = WINDOW // 2, np.diff(words)
        count = np.maximum(-(-(n - WINDOW) // step), 0) + 1
        told = np.flatnonzero(x[:-1].any(axis=1))
        text = np.searchsorted(words, told, "right") - 1
        window = (told - words[text]) // step
        text, window = np.concatenate((text, text)), np.concatenate((window, window - 1))
        real = (window >= 0) & (window < count[text])
        key = np.unique(text[real] * (len(hashes) + 1) + window[real])
        text, window = key // (len(hashes) + 1), key % (len(hashes) + 1)
        place = (words[text] + window * step)[:, None] + np.arange(WINDOW)
        return x[np.where(place < words[text + 1][:, None], place, len(hashes))], text, count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WindowReader:
    """A bidirectional gated recurrent network with attention pooling and one output."""

    def __init__(self, inputs: int = 2, hidden: int = HIDDEN, seed: int = 5):
        rng, h = np.random.default_rng(seed), hidden
        shapes = {"A": (2 * h, h), "v": (h,), "w": (2 * h,), "a": (h,), "c": (1,)}
        for d in "fb":
            shapes |= {f"W{d}": (inputs, 3 * h), f"U{d}": (h, 3 * h), f"b{d}": (3 * h,)}
        self.p = {k: (rng.normal(0, 0.4, s) if k[0] in "AvwWU" else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}
        self.h = h

    def _read(self, x: np.ndarray, d: str) -> tuple[np.ndarray, list]:
        """States after each word of x (windows, words, inputs) in one direction, and what the gradient needs."""
        h, U = self.h, self.p[f"U{d}"]
        gates = x @ self.p[f"W{d}"] + self.p[f"b{d}"]
        state, states, kept = np.zeros((len(x), h), np.float32), np.empty((*x.shape[:2], h), np.float32), []
        for t in range(x.shape[1]) if d == "f" else range(x.shape[1] - 1, -1, -1):
            back = state @ U
            both = _sigmoid(gates[:, t, : 2 * h] + back[:, : 2 * h])
            z, r = both[:, :h], both[:, h:]
            new = np.tanh(gates[:, t, 2 * h :] + r * back[:, 2 * h :])
            kept.append((t, state, z, r, new, back[:, 2 * h :]))
            state = new + z * (state - new)
            states[:, t] = state
        return states, kept

    def _forward(self, x: np.ndarray):
        p = self.p
        (f, kept_f), (b, kept_b) = self._read(x, "f"), self._read(x, "b")
        states = np.concatenate((f, b), axis=2)
        u = np.tanh(states @ p["A"] + p["a"])
        share = np.exp(u @ p["v"])
        share /= share.sum(axis=1, keepdims=True)
        pooled = (share[:, :, None] * states).sum(axis=1)
        return _sigmoid(pooled @ p["w"] + p["c"]), (states, u, share, pooled, kept_f, kept_b)

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability for each window that it is toxic."""
        parts = [self._forward(x[i : i + 4096])[0] for i in range(0, len(x), 4096)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss."""
        p, h = self.p, self.h
        out, (states, u, share, pooled, kept_f, kept_b) = self._forward(x)
        error = (out - y) * weight
        g = {"w": pooled.T @ error, "c": error.sum(keepdims=True)}
        d_pooled = error[:, None] * p["w"]
        d_share = np.einsum("nth,nh->nt", states, d_pooled)
        d_score = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
        g["v"] = np.einsum("nt,ntk->k", d_score, u)
        d_u = d_score[:, :, None] * p["v"] * (1 - u * u)
        g["A"], g["a"] = np.einsum("nth,ntk->hk", states, d_u), d_u.sum(axis=(0, 1))
        d_states = share[:, :, None] * d_pooled[:, None] + d_u @ p["A"].T
        for d, kept, own in (("f", kept_f, d_states[:, :, :h]), ("b", kept_b, d_states[:, :, h:])):
            g |= {k: np.zeros_like(p[k]) for k in (f"W{d}", f"U{d}", f"b{d}")}
            left = np.zeros((len(x), h), np.float32)
            for t, before, z, r, new, back in reversed(kept):
                left = left + own[:, t]
                d_new = left * (1 - z) * (1 - new * new)
                d_z = left * (before - new) * z * (1 - z)
                d_r = d_new * back * r * (1 - r)
                from_x, from_h = np.concatenate((d_z, d_r, d_new), axis=1), np.concatenate((d_z, d_r, d_new * r), axis=1)
                g[f"W{d}"] += x[:, t].T @ from_x
                g[f"b{d}"] += from_x.sum(axis=0)
                g[f"U{d}"] += before.T @ from_h
                left = left * z + from_h @ p[f"U{d}"].T
        return g

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 250, batch: int = 256, rate: float = 0.02) -> None:
        """Adam on random batches, both labels weighing the same."""
        rng = np.random.default_rng(11)
        weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-6), 0.5 / max(1 - y.mean(), 1e-6)).astype(np.float32)
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(x), batch)
            for k, g in self.gradients(x[rows], y[rows], weight[rows] / batch).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)


def _find_evidence(texts: DataFrame) -> Evidence:
    """Features found clearly more often in toxic texts. Of texts with the same mark, near copies, one counts."""
    seen = measure_texts(texts, "text", ["toxic"], _seen, "features array<long>, mark long")
    once = seen.select("row.toxic", "mark", "features").dropDuplicates(["toxic", "mark"]).checkpoint()
    n = {r.toxic: r["count"] for r in once.groupBy("toxic").count().collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    counts = (
        once.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
        .agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
        .where(F.col("t") >= max(3, 0.005 * toxic))
        # the logarithm of the ratio, less one standard error
        .withColumn("weight", F.expr(f"ln((t + 0.5) / {toxic + 1} / (c + 0.5) * {clean + 1}) - sqrt(1 / (t + 0.5) + 1 / (c + 0.5))"))
        .where("weight > 1").select("feature", "weight")
    )  # at most a few hundred times the words of one text pass, as each needs half a percent of the toxic texts
    return Evidence({r.feature: r.weight / 4 for r in counts.collect()})


def train_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TRAINING_TEXTS) -> tuple[Evidence, WindowReader]:
    """Evidence and network from rows (id, text) and (id, toxic); a hash picks about ``texts_per_label`` for each label.

    The sample is picked by id, so other texts are never moved. Rows with a null id or text or a label
    other than 0 and 1 are not used. Without both labels every text scores the same.
    """
    shared_folder(docs.sparkSession)
    texts = docs.where("text IS NOT NULL")
    usable = texts.select("id").join(labels.where("toxic IN (0, 1)"), "id")
    n = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    reader, nothing = WindowReader(), Evidence({})
    if len(n) < 2:
        return nothing, reader
    part = F.when(F.col("toxic") == 1, texts_per_label / n[1]).otherwise(texts_per_label / n[0])
    pick = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    picked = usable.where(pick < part * 1_000_000).select("id", F.col("toxic").cast("int").alias("toxic")).distinct().checkpoint()
    if picked.count() <= 4 * texts_per_label:
        picked = F.broadcast(picked)
    chosen = texts.join(picked, "id").select("text", "toxic", (F.xxhash64("id", F.lit(1)) % 2 == 0).alias("first")).checkpoint()
    evidence = _find_evidence(chosen.where("first"))

    def worst(data: np.ndarray, bounds: np.ndarray) -> dict:
        """The window of each text with the most evidence, which stands for the text in training."""
        x, text, _ = evidence.windows(data, bounds)
        out = np.zeros((len(bounds) - 1, WINDOW * 2), np.float32)
        order = np.argsort(x.sum(axis=(1, 2)), kind="stable")
        out[text[order]] = x[order].reshape(len(x), WINDOW * 2)  # the last one written is the largest
        return {"x": list(out)}

    rows = measure_texts(chosen.where("NOT first"), "text", ["toxic"], worst, "x array<float>").select("x", "row.toxic").collect()  # half of the sample at most
    rows.sort()  # so that every run trains alike
    if rows:
        reader.train(np.array([r.x for r in rows], np.float32).reshape(-1, WINDOW, 2), np.array([r.toxic for r in rows], np.float32))
    return evidence, reader


def score_toxicity(docs: DataFrame, model: tuple[Evidence, WindowReader], columns: list[str], text: str = "text") -> DataFrame:
    """``row`` (the given columns) and ``score`` from 0 to 1; null and empty texts score like one neutral window."""
    evidence, reader = model
    neutral = float(reader.scores(np.zeros((1, WINDOW, 2), np.float32))[0])

    def score(data: np.ndarray, bounds: np.ndarray) -> dict:
        x, text, windows = evidence.windows(data, bounds)
        told = np.bincount(text, minlength=len(windows))
        out = np.where(told < windows, neutral, 0.0)
        np.maximum.at(out, text, reader.scores(x))
        return {"score": out}

    return measure_texts(docs, text, columns, score, "score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones; the rest is held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    known = labels.where(~held_out).select("doc_id", "toxic").distinct()
    model = train_toxicity(docs.select(F.col("doc_id").alias("id"), "text"), known.withColumnRenamed("doc_id", "id"))
    scored = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model, ["doc_id", "held_out"])
    return scored.select("row.*", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
