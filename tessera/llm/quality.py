"""Quality rules: fixed limits on repetition and length, then boosted trees over text statistics.

The statistics come from whole texts in one pass inside tasks.  The trees learn from a bounded,
evenly drawn sample of labelled documents; more symbols, repeated lines or repeated passages can
only lower the score, however the training data lie (monotonic constraints).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessera.llm.arrow_text import Words, add_columns, byte_view, keep_rows, segment_sums, split_words
from tessera.llm.boosted_trees import Trees, fit_trees
from tessera.llm.samples import labelled_sample

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents are kept from this probability of good quality on.
KEEP_FROM = 0.5
#: At most this many labelled documents train the trees.
SAMPLE_ROWS = 20_000

#: Features of the trees and the direction in which each may move the score.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbol_share": -1, "duplicate_line_share": -1, "repeated_share": -1,
    "upper_share": 0, "digit_share": 0, "mark_share": 0, "distinct_share": 0, "top_word_share": 0, "words_a_line": 0,
}
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _byte_counts(data: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return segment_sums(wanted[data], bounds)


def _table(chars: bytes) -> np.ndarray:
    out = np.zeros(256, dtype=np.uint8)
    out[list(chars)] = 1
    return out


def repeated_words(words: Words, window: int = WINDOW) -> np.ndarray:
    """Per text, the words that lie in a run of ``window`` words found at least twice in the text."""
    n, codes = len(words.codes), words.codes
    if n < window:
        return np.zeros(len(words.starts) - 1, dtype=np.int64)
    owner = words.owner()
    rng = np.random.default_rng(7)
    value = rng.integers(1, 2**63, size=len(words.vocab), dtype=np.uint64)[codes]
    places = n - window + 1
    mix = owner[:places].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for k in range(window):
        mix = mix * np.uint64(0xD1342543DE82EF95) + value[k : k + places]
        mix ^= mix >> np.uint64(29)
    whole = np.flatnonzero(owner[:places] == owner[window - 1 :])
    mix = mix[whole]
    order = np.argsort(mix, kind="stable")
    ranked = mix[order]
    same = ranked[1:] == ranked[:-1]
    twice = np.zeros(len(ranked), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    at = whole[order[twice]]
    cover = np.bincount(at, minlength=n + 1)[: n + 1] - np.bincount(at + window, minlength=n + 1)[: n + 1]
    return segment_sums((np.cumsum(cover[:n]) > 0).astype(np.int64), words.starts)


def duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its lines and those with a word that equal an earlier line of the text."""
    lists = pc.split_pattern(texts, "\n")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    starts = offsets - offsets[0]
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[codes]
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    _, first = np.unique(owner * (len(coded.dictionary) + 1) + codes, return_index=True)
    again = worded.astype(np.int64)
    again[first] = 0
    return np.diff(starts), segment_sums(again, starts)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts and features of each whole text."""
    words = split_words(texts)
    data, bounds = byte_view(texts)
    space = _table(b" \t\n\v\f\r")
    starts_char = (np.arange(256) & 0xC0) != 0x80
    n = np.diff(words.starts)
    out = {
        "n_words": n,
        "word_chars": _byte_counts(data, bounds, (starts_char & (space == 0)).astype(np.uint8)),
        "n_symbols": _byte_counts(data, bounds, _table(SYMBOLS)),
        "n_repeat_words": repeated_words(words),
    }
    lines, out["n_dup_lines"] = duplicate_lines(texts)
    some, chars = np.maximum(n, 1), np.maximum(out["word_chars"], 1)
    pairs, times = np.unique(words.owner() * (len(words.vocab) + 1) + words.codes, return_counts=True)
    holder = np.searchsorted(pairs // (len(words.vocab) + 1), np.arange(len(n) + 1))
    top = np.zeros(len(n))
    full = np.flatnonzero(np.diff(holder))
    if len(full):
        top[full] = np.maximum.reduceat(times, holder[:-1][full])
    out |= {
        "log_words": np.log1p(n),
        "word_length": chars / some,
        "symbol_share": out["n_symbols"] / chars,
        "duplicate_line_share": out["n_dup_lines"] / lines,
        "repeated_share": out["n_repeat_words"] / some,
        "upper_share": _byte_counts(data, bounds, _table(bytes(range(65, 91)))) / chars,
        "digit_share": _byte_counts(data, bounds, _table(b"0123456789")) / chars,
        "mark_share": _byte_counts(data, bounds, _table(b"!?.,;:-_/\\()[]{}=+~^'\"`@")) / chars,
        "distinct_share": np.diff(holder) / some,
        "top_word_share": top / some,
        "words_a_line": n / lines,
    }
    return out


def _features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack([stats[f].astype(np.float64) for f in FEATURES], axis=1)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Trees:
    """Trees fitted to ``labels`` (doc_id, quality 0 or 1) on at most ``rows`` of the documents."""
    sample = labelled_sample(docs, labels, "quality", rows)
    schema = T.StructType([T.StructField(f, T.DoubleType()) for f in FEATURES])

    def compute(texts: pa.Array) -> dict:
        stats = text_statistics(texts)
        return {f: stats[f].astype(np.float64) for f in FEATURES}

    table = add_columns(sample, "text", schema, compute, keep=["doc_id", "label"]).orderBy("doc_id", *FEATURES).toPandas()
    return fit_trees(table[list(FEATURES)].to_numpy(np.float64), table["label"].to_numpy(np.float64), np.array(list(FEATURES.values())))


def verdicts(texts: pa.Array, model: Trees, keep_from: float = KEEP_FROM) -> dict[str, np.ndarray]:
    """Counts, ``base_failed``, ``quality`` (0 to 1) and ``kept`` of each text."""
    stats = text_statistics(texts)
    n = stats["n_words"]
    failed = (n < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
    quality = model.probability(_features(stats))
    counts = {c: stats[c].astype(np.int64) for c in COUNTS}
    return counts | {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= keep_from)}


def judge_quality(docs: DataFrame, model: Trees, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with the columns of ``verdicts``.

    A null text counts as an empty one and fails the fixed limits.  Input columns with the names
    of added ones are replaced.  Repeated rows get the same verdict each.
    """
    added = T.StructType(
        [T.StructField(c, T.LongType()) for c in COUNTS]
        + [T.StructField("base_failed", T.BooleanType()), T.StructField("quality", T.DoubleType()), T.StructField("kept", T.BooleanType())]
    )
    return add_columns(docs, "text", added, lambda texts: verdicts(texts, model), keep)


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts and verdict per document, with trees trained on the labelled documents."""
    return judge_quality(docs, train_quality(docs, labels), keep=["doc_id"])


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they are."""
    model = train_quality(docs, labels)
    return keep_rows(docs, "text", lambda texts: verdicts(texts, model)["kept"])
