"""Quality rules whose cutoffs are certified to reject few good documents.

Each rule compares one measure of a text with a cutoff. Cutoffs are not set by hand: labelled
documents, split by length into strata, show how many good and bad ones a cutoff would reject.
For each stratum and rule, cutoffs are tested from the mildest on, and testing stops at the first
one for which an exact binomial test can't rule out that more than the permitted share of good
documents is rejected. Testing in a fixed order needs no correction for the number of cutoffs; the
error level is divided by the number of strata and rules (Bonferroni). Among the certified cutoffs
the one that best separates bad from good is used. A rule without a certified cutoff is off.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as W
from tidewater.llm.texts import measure_texts

STEPS = 50  # cutoffs tried: 1/50 to 50/50
STRATA = (200, 1000)  # a text belongs to the first stratum with more words than it has, or to the last

# Shares from 0 to 1; a rule rejects a text whose share reaches the cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "shouts": "n_shouts / n_words",
    "bare_marks": "n_bare_marks / n_words",
    "repeats": "n_repeat_words / n_words",
    "copied_lines": "n_dup_lines / n_lines",
}
FIELDS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_capitals long, n_shouts long, n_bare_marks long")


def _bytes_in(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL = _bytes_in(b"#*$%&|<>")
_CAPITAL = _bytes_in(bytes(range(65, 91)))
_SHOUT = _bytes_in(b"!?")
_PLAIN = _bytes_in(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
_WORD_CHAR = ~W.SPACE & ~_bytes_in(bytes(range(128, 192)))


def _repeated_words(words: np.ndarray, bounds: np.ndarray, k: int = 3) -> np.ndarray:
    """For each text, the words that stand in a window of k words found at least twice in it."""
    windows, at = W.shingles(words, bounds, k, short=False)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
    order = np.argsort(W.mix(windows + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    twice = (windows[order][1:] == windows[order][:-1]) & (text[order][1:] == text[order][:-1])
    again = np.zeros(len(windows) + 1, bool)
    again[order[1:][twice]] = True
    again[order[:-1][twice]] = True
    first = np.flatnonzero(again)
    first = first - at[text[first]] + bounds[text[first]] if len(first) else first
    covered = np.zeros(len(words) + k, bool)
    for j in range(k):
        covered[first + j] = True
    return W.sums(covered[: len(words)], bounds)


def measures(data: np.ndarray, bounds: np.ndarray) -> dict:
    """Counts of each text. A line counts as copied if it has a word and equals an earlier line."""
    starts, ends, words = W.word_spans(data, bounds)
    prefix = W.prefix_hash(data, fold_case=False)
    newline = np.zeros(256, bool)
    newline[10] = True
    line_starts, line_ends, lines = W.word_spans(data, bounds, newline)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_bounds = np.concatenate(([0], np.cumsum(filled)))[lines]
    line_hashes = W.span_hash(prefix, line_starts[filled], line_ends[filled])
    n_lines = np.diff(line_bounds)
    plain = np.concatenate(([0], np.cumsum(_PLAIN[data])))
    return {
        "n_words": np.diff(words),
        "word_chars": W.sums(_WORD_CHAR[data], bounds),
        "n_symbols": W.sums(_SYMBOL[data], bounds),
        "n_dup_lines": n_lines - np.diff(W.distinct(line_hashes, line_bounds)[1]),
        "n_repeat_words": _repeated_words(W.span_hash(prefix, starts, ends), words),
        "n_lines": n_lines,
        "n_capitals": W.sums(_CAPITAL[data], bounds),
        "n_shouts": W.sums(_SHOUT[data], bounds),
        "n_bare_marks": W.sums(plain[ends] == plain[starts], words),
    }


def surely_below(rejected: int, n: int, limit: float, level: float) -> bool:
    """Whether ``rejected`` of ``n`` rules out a rate over ``limit``: P(X <= rejected) <= level for X ~ Binomial(n, limit)."""
    if not n or rejected >= limit * n:
        return False
    log = math.lgamma(n + 1) - math.lgamma(rejected + 1) - math.lgamma(n - rejected + 1)
    term = math.exp(log + rejected * math.log(limit) + (n - rejected) * math.log1p(-limit))
    total, x = term, rejected
    while x > 0 and term > total * 1e-12:
        term *= x * (1 - limit) / ((n - x + 1) * limit)
        total, x = total + term, x - 1
    return total <= level


def _stratum() -> Column:
    return F.coalesce(*(F.when(F.col("n_words") < most, i) for i, most in enumerate(STRATA)), F.lit(len(STRATA)))


def _step(rule: str) -> Column:
    """The strictness steps that a text's share reaches, 0 to STEPS."""
    top, bottom = RULES[rule].split(" / ")
    return F.when(F.col(bottom) > 0, F.least(F.lit(STEPS), F.floor(F.col(top) * STEPS / F.col(bottom)))).otherwise(0).cast("int")


def certified_cutoffs(labelled: DataFrame, max_false_rejections: float, error: float) -> dict[tuple[int, str], int]:
    """{(stratum, rule): step} from measured texts with a column ``good``; absent where none is certified."""
    steps = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), _step(rule).alias("step")) for rule in RULES)))
    counts = (
        labelled.select(_stratum().alias("stratum"), "good", steps.alias("x")).groupBy("stratum", "x.rule", "x.step")
        .agg(F.count_if(F.col("good")).alias("good"), F.count_if(~F.col("good")).alias("bad")).collect()  # at most strata x rules x steps rows
    )
    level, limit = error / (len(RULES) * (len(STRATA) + 1)), max_false_rejections / len(RULES)
    chosen = {}
    for key in {(r.stratum, r.rule) for r in counts}:
        own = {r.step: r for r in counts if (r.stratum, r.rule) == key}
        n = sum(r.good for r in own.values())
        good = bad = best = 0
        for step in range(STEPS, 0, -1):
            good, bad = good + (own[step].good if step in own else 0), bad + (own[step].bad if step in own else 0)
            if not surely_below(good, n, limit, level):
                break
            if bad - 5 * good > best:
                best, chosen[key] = bad - 5 * good, step
    return chosen


def judge_quality(docs: DataFrame, labels: DataFrame, columns: list[str], id: str = "doc_id", text: str = "text",
                  max_false_rejections: float = 0.03, error: float = 0.05) -> DataFrame:
    """Measures and verdict of every document: ``row`` (the given columns), counts, ``base_failed``, ``kept``.

    ``labels`` holds the id and ``quality``, 1 for good. ``base_failed``: under 50 words, or over half
    of the words in repeated three-word windows. Other texts are kept unless a certified rule of their
    stratum rejects them; all rules together reject more than ``max_false_rejections`` of the good ones
    with a chance of at most ``error``. Null and empty texts have no words and fail. Rows with a null
    label or id, or a label that isn't 0 or 1, are not used as labels; without usable labels only the
    base rules act. Repeated rows are judged alike.
    """
    known = labels.where("quality IN (0, 1)").select(F.col(id).alias("id"), (F.col("quality") == 1).alias("good")).distinct()
    labelled = measure_texts(docs, text, [id], measures, FIELDS).join(known, F.col(f"row.{id}") == F.col("id"))
    cutoffs = certified_cutoffs(labelled, max_false_rejections, error)
    rejects = [(_stratum() == stratum) & (_step(rule) >= step) for (stratum, rule), step in sorted(cutoffs.items())]
    found = measure_texts(docs, text, columns, measures, FIELDS)
    found = found.withColumn("base_failed", F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))
    return found.withColumn("kept", ~F.greatest(F.col("base_failed"), F.lit(False), *rejects))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return judge_quality(docs, labels, ["doc_id"]).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
