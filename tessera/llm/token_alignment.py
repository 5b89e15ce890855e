"""Which tokens of two vocabularies stand for the same stretch of text, and how often.

Both vocabularies cut the same bytes.  Wherever an A token and a B token end together they are linked.
One of two linked tokens is the tail of the other, so the vocabularies alone bound the pairs that can
ever be linked: some 300,000 for two of common size, however large the collection.  A minimal perfect
hash numbers these pairs.  The first pass aligns all documents and counts links in dense vectors by
those numbers, one per task, which are summed as a tree.  The second pass aligns the documents again
and looks each link's count up.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import add_columns, byte_view, segment_sums, slices, spell
from tessera.llm.packing import byte_tokens, byte_vocabulary, token_widths
from tessera.llm.piece_tokens import ENCODE_BYTES, PieceModel, piece_model

#: Counters in one slice of a count vector, and vectors summed by one task.
SLICE_COUNTERS = 1 << 16
SUMMED_TOGETHER = 64


class PairNumbers:
    """A minimal perfect hash: each of ``n`` different keys has its own number below ``n``.

    Keys that share their place in a level's table with another key go on to the next, smaller level.
    The keys themselves are kept, so that a key that was not numbered is noticed.
    """

    def __init__(self, keys: np.ndarray):
        self.sizes, tables, rest = [], [], keys
        while len(rest):
            self.sizes.append(2 * len(rest) + 1)
            at = self._place(rest, len(self.sizes) - 1)
            tables.append(np.bincount(at, minlength=self.sizes[-1]) == 1)
            rest = rest[~tables[-1][at]]
        taken = np.concatenate(tables or [np.zeros(0, dtype=bool)])
        self.number = np.where(taken, np.cumsum(taken) - 1, -1).astype(np.int32)
        self.keys = np.zeros(0, dtype=np.int64)
        self.keys = keys[np.argsort(self._find(keys))]

    def _place(self, keys: np.ndarray, level: int) -> np.ndarray:
        mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * level)
        mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(self.sizes[level])).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        found, rest, start = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            found[rest] = self.number[start + self._place(keys[rest], level)]
            rest, start = rest[found[rest] < 0], start + size
        return found

    def of(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys, all of which must be known."""
        found = self._find(keys)
        if len(keys) and (found.min() < 0 or (self.keys[found] != keys).any()):
            raise ValueError("a pair of tokens that do not end alike was linked")
        return found


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def linkable_pairs(ranks: str, model: PieceModel) -> np.ndarray:
    """The keys of all pairs of an A and a B token of which one is the tail of the other."""
    ends: dict[bytes, list[int]] = {}
    data = model.surface.tobytes()
    for token in np.flatnonzero((model.surface_size > 0) & ~model.silent).tolist():
        start = model.surface_start[token]
        ends.setdefault(data[start : start + model.surface_size[token]], []).append(token)
    words = byte_vocabulary(ranks)
    pairs = {(a, b) for word, a in words.items() for k in range(len(word)) for b in ends.get(word[k:], ())}
    pairs |= {(words[w[k:]], b) for w, tokens in ends.items() for k in range(1, len(w)) if w[k:] in words for b in tokens}
    a, b = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
    return _pair_keys(a, b)


class Alignment:
    """The tokens of some texts in both vocabularies, and their links.

    Token bytes are those of the text after one space.  Texts that are empty or that B does not spell
    exactly have no tokens.
    """

    def __init__(self, texts: pa.Array, ranks: str, model: PieceModel):
        spaced = pc.binary_join_element_wise(" ", texts, "")
        wanted, bounds = byte_view(spaced)
        a, a_bounds = _without_ends(*byte_tokens(spaced, ranks, 0))
        lists = model.encode(texts)
        b, b_bounds = _without_ends(lists.flatten().to_numpy(), lists.offsets.to_numpy().astype(np.int64))
        size = model.surface_size[b]
        ends = np.append(0, np.cumsum(size))
        length = np.diff(bounds)
        same = np.diff(ends[b_bounds]) == length
        token = np.repeat(same, np.diff(b_bounds))
        b, size = b[token], size[token]
        spelled, _ = spell(b, np.zeros(1, np.int64), np.append(model.surface_start, len(model.surface)), model.surface)
        wrong = segment_sums(spelled != wanted[np.repeat(same, length)], np.append(0, np.cumsum(length[same])))
        exact = same.copy()
        exact[same] = wrong == 0
        token = np.repeat(exact[same], np.diff(b_bounds)[same])
        self.b, b_ends = b[token], np.cumsum(size[token])
        self.a = a[np.repeat(exact, np.diff(a_bounds))].astype(np.int64)
        a_ends = np.cumsum(token_widths(ranks)[self.a])
        self.n_a, self.n_b = np.diff(a_bounds) * exact, np.diff(b_bounds) * exact
        at = np.searchsorted(a_ends, b_ends)
        self.b_closes = a_ends[at] == b_ends if len(at) else np.zeros(0, dtype=bool)
        self.a_closes = np.zeros(len(self.a), dtype=bool)
        self.a_closes[at[self.b_closes]] = True

    def links(self) -> np.ndarray:
        """The key of each link, in the order of the texts."""
        return _pair_keys(self.a[self.a_closes], self.b[self.b_closes])

    def link_bounds(self) -> np.ndarray:
        """Where each text's links start and end."""
        return np.append(0, np.cumsum(self.b_closes))[np.append(0, np.cumsum(self.n_b))]

    def digests(self) -> list[str]:
        """SHA-256 of each text's groups: ids joined by commas, A before B, groups joined by semicolons."""
        # Tokens of a group stand together, those of A first.
        a_group, b_group = (np.cumsum(c) - c for c in (self.a_closes, self.b_closes))
        a_before = np.append(0, np.cumsum(np.bincount(b_group, minlength=1)))[a_group]
        b_before = np.cumsum(np.bincount(a_group, minlength=1))[b_group] if len(b_group) else b_group
        ids, sign = (np.empty(len(self.a) + len(self.b), dtype=np.int64) for _ in range(2))
        for tokens, closes, before, last in ((self.a, self.a_closes, a_before, 1), (self.b, self.b_closes, b_before, 2)):
            place = np.arange(len(tokens)) + before
            ids[place], sign[place] = tokens, np.where(closes, last, 0)
        bounds = np.append(0, np.cumsum(self.n_a + self.n_b))
        letters, bounds = spell(ids * 3 + sign, bounds, *_written_ids(int(ids.max(initial=0)).bit_length()))
        view = memoryview(letters.tobytes())
        return [hashlib.sha256(view[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


@functools.cache
def _written_ids(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of so many bits in decimal, each with a comma, a bar and a semicolon, and their bounds."""
    words = [b"%d%c" % (i, sign) for i in range(1 << bits) for sign in b",|;"]
    return np.append(0, np.cumsum([len(w) for w in words])).astype(np.int64), np.frombuffer(b"".join(words), dtype=np.uint8)


def _without_ends(ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and text bounds without the end id that closes each text."""
    stay = np.ones(len(ids), dtype=bool)
    stay[bounds[1:] - 1] = False
    return ids[stay], bounds - np.arange(len(bounds))


def _link_counts(docs: DataFrame, ranks: str, model_path: str, numbers) -> np.ndarray:
    """How often each numbered pair is linked in all documents."""
    total = len(numbers.value.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(total, dtype=np.int64)
        for batch in slices(batches, "text", ENCODE_BYTES):
            links = Alignment(pc.fill_null(batch.column("text"), ""), ranks, piece_model(model_path)).links()
            counts += np.bincount(numbers.value.of(links), minlength=total)
        task = TaskContext.get().partitionId()
        for part, start in enumerate(range(0, total, SLICE_COUNTERS)):
            row = counts[start : start + SLICE_COUNTERS]
            yield pa.RecordBatch.from_pydict({"task": pa.array([task]), "part": pa.array([part]), "counts": pa.array([row])})

    def add(table: pa.Table) -> pa.Table:
        rows = table["counts"].combine_chunks()
        summed = rows.flatten().to_numpy().reshape(len(rows), -1).sum(0)
        return pa.table({"task": table["task"][:1], "part": table["part"][:1], "counts": pa.array([summed])})

    columns = "task long, part long, counts array<long>"
    vectors = docs.select("text").mapInArrow(count, columns)
    for together in (SUMMED_TOGETHER, SUMMED_TOGETHER**2, 1 << 40):
        vectors = vectors.groupBy("part", F.floor(F.col("task") / together)).applyInArrow(add, columns)
    return np.concatenate([np.zeros(0, np.int64)] + [r["counts"] for r in sorted(vectors.collect(), key=lambda r: r["part"])])


def alignment_table(docs: DataFrame, ranks: str, model_path: str) -> DataFrame:
    """How the tokens of each document in two vocabularies match.

    ``ranks`` is the path of a byte-level vocabulary in tiktoken's format (A), ``model_path`` that of a
    SentencePiece BPE model (B).  Per row of ``docs`` (doc_id, text): n_a and n_b tokens, n_groups
    stretches between common ends, n_links, n_best links whose count in all documents is the highest
    of their B token (ties included), count_sum over the links, and a digest of the groups.

    Null and empty texts, and texts that B does not spell exactly, give zeros and an empty digest.
    Repeated rows count and appear as often as they occur.  An empty table gives no rows.
    """
    model = piece_model(model_path)
    numbers = docs.sparkSession.sparkContext.broadcast(PairNumbers(linkable_pairs(ranks, model)))
    counts = _link_counts(docs, ranks, model_path, numbers)
    if not len(counts):
        counts = np.zeros(len(numbers.value.keys), dtype=np.int64)
    of_b = numbers.value.keys & 0xFFFFFFFF
    highest = np.zeros(len(model.surface_size), dtype=np.int64)
    np.maximum.at(highest, of_b, counts)
    known = docs.sparkSession.sparkContext.broadcast((counts, counts == highest[of_b]))
    fields = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    added = T.StructType([T.StructField(n, T.LongType()) for n in fields] + [T.StructField("groups_sha256", T.StringType())])

    def look_up(texts: pa.Array) -> dict:
        aligned = Alignment(texts, ranks, piece_model(model_path))
        pair, bounds = numbers.value.of(aligned.links()), aligned.link_bounds()
        count, best = (x[pair] for x in known.value)
        links = np.diff(bounds)
        sums = (segment_sums(x, bounds) for x in (best, count))
        return dict(zip(added.names, (aligned.n_a, aligned.n_b, links, links, *sums, pa.array(aligned.digests(), pa.string()))))

    return add_columns(docs, "text", added, look_up, ["doc_id"], ENCODE_BYTES)
