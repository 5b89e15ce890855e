"""Pack token sequences of fixed capacity with as few sequences as possible.

However many documents there are, the packing problem is only a table of how many pieces have each
length.  The plan is made from that table: first the dominance reduction of Martello and Toth fixes
sets that some best packing surely contains, then best fit places what is left, longest first.
Both work on whole groups of equal lengths.  Spark numbers the pieces of each length, and a piece
finds its sequence and offset from its number.
"""

from __future__ import annotations

import base64
import functools
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import slices, spell
from tessera.session import new_run_dir

CAPACITY = 2048
#: Pieces of one length are numbered in groups of about this many rows.
NUMBERED_TOGETHER = 100_000
_SPACE = r"[\s\x0B\x1C-\x1F\x{85}\p{Z}]"


#: How byte-level vocabularies of this family cut text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.cache
def byte_vocabulary(path: str) -> dict[bytes, int]:
    """The tokens of a rank file in tiktoken's format, with their ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def token_widths(path: str) -> np.ndarray:
    """The number of bytes of each token of a rank file."""
    ranks = byte_vocabulary(path)
    width = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
    width[list(ranks.values())] = [len(token) for token in ranks]
    return width


@functools.cache
def _encoder(path: str, added: tuple[tuple[str, int], ...]):
    import tiktoken

    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=byte_vocabulary(path), special_tokens=dict(added))


def added_tokens(tokenizer: str) -> tuple[tuple[str, int], ...]:
    """The added tokens of a tokenizer's JSON file, which are whole tokens wherever they occur in a text."""
    with open(tokenizer, encoding="utf-8") as file:
        return tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"])


def byte_tokens(
    texts: pa.Array, ranks: str, end_id: int, added: tuple[tuple[str, int], ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each text closed by ``end_id``, and the texts' bounds.

    Tokens never reach across a space that stands alone between two words, so each distinct word is
    encoded once, with the space before it, and all of them in one go.  The first word of a text has
    no such space.  Texts in which a space touches other white space, and those that hold one of the
    tokens ``added`` to the vocabulary, are encoded as a whole.
    """
    encoder, width = _encoder(ranks, added), token_widths(ranks)
    whole = pc.match_substring_regex(texts, f"{_SPACE} | {_SPACE}")
    for token, _ in added:
        whole = pc.or_(whole, pc.match_substring(texts, token))
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = lists.offsets.to_numpy().astype(np.int64)
    starts = starts - starts[0]
    coded = lists.flatten().dictionary_encode()
    codes, vocab = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary
    joined = pc.binary_join_element_wise(" ", pc.if_else(pc.equal(vocab, ""), None, vocab), "")
    size = pc.fill_null(pc.binary_length(joined), 0).to_numpy(zero_copy_only=False)
    ids = encoder.encode_to_numpy("".join(joined.drop_null().to_pylist())).astype(np.uint32)
    ends = np.searchsorted(np.cumsum(width[ids]), np.cumsum(size), side="right")
    # Single encodings: a space that ends a text, first words, and texts taken as a whole.
    opening, at = np.unique(codes[starts[:-1]], return_inverse=True)
    inner = np.ones(len(codes), dtype=bool)
    inner[starts[:-1]] = False
    blank = pc.index(vocab, "").as_py()
    codes[inner & (codes == blank)] = len(vocab)
    codes[starts[:-1]] = len(vocab) + 1 + at
    apart = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    codes[starts[apart]] = len(vocab) + 1 + len(opening) + np.arange(len(apart))
    singles = [" ", *vocab.take(pa.array(opening)).to_pylist(), *texts.take(pa.array(apart)).to_pylist()]
    more = [encoder.encode_to_numpy(t, allowed_special="all").astype(np.uint32) for t in singles] + [np.array([end_id], dtype=np.uint32)]
    offsets = np.concatenate([[0], ends, len(ids) + np.cumsum([len(m) for m in more])])
    codes = np.insert(codes, starts[1:], len(offsets) - 2)
    return spell(codes, starts + np.arange(len(starts)), offsets, np.concatenate([ids, *more]))


def cut_documents(
    docs: DataFrame, ranks: str, capacity: int = CAPACITY, end_id: int = 0, added: tuple[tuple[str, int], ...] = ()
) -> DataFrame:
    """One row per piece: doc_id, piece (from 0), start, length, ids (unsigned 32-bit, little-endian).

    ``ranks`` is the path of a byte-level vocabulary in tiktoken's format, ``added`` its :func:`added_tokens`.
    Documents of at most ``capacity`` tokens are one piece.  Longer ones give full pieces after a
    first one that takes the remainder.  A null text counts as an empty one, whose only token is
    the end id.
    """
    fields = [("piece", T.IntegerType()), ("start", T.LongType()), ("length", T.LongType()), ("ids", T.BinaryType())]
    schema = T.StructType([docs.schema["doc_id"]] + [T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, bounds = byte_tokens(pc.fill_null(batch.column("text"), ""), ranks, end_id, added)
            size = np.diff(bounds)
            pieces = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = size - (pieces - 1) * capacity
            start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[doc])
            at = np.append(0, np.cumsum(length)) * 4
            data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            cols = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), data]
            yield pa.RecordBatch.from_arrays(cols, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


@dataclass
class Plan:
    """Row ``k`` places the pieces of ``length[k]`` numbered from ``first[k]`` on: ``each[k]`` of
    them side by side from ``offset[k]`` on in every sequence from ``sequence[k]`` on."""

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequence: np.ndarray
    sequences: int


def _largest_pair(sizes: np.ndarray, counts: np.ndarray, room: int) -> int:
    """The largest sum of two pieces that is at most ``room``, or 0."""
    have = sizes[counts[sizes] > 0]
    other = np.searchsorted(have, room - have, side="right") - 1
    good = other >= 0
    a, b = have[good], have[other[good]]
    twin = (a == b) & (counts[a] < 2)
    lower = other[good][twin] - 1
    b[twin] = np.where(lower >= 0, have[np.maximum(lower, 0)], -(room + 1))
    return max(0, int((a + b).max(initial=0)))


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> Plan:
    """Place ``counts[s]`` pieces of each length ``s``, with steps per length and not per piece."""
    left = counts.astype(np.int64).copy()
    groups: list[tuple[list[tuple[int, int]], int]] = []  # ([(length, how many)], sequences)
    for size in range(capacity, 0, -1):
        while left[size]:
            left[size] -= 1
            have = np.flatnonzero(left[1 : capacity - size + 1]) + 1
            smallest = np.repeat(have[:3], np.minimum(left[have[:3]], 3))[:3]
            left[size] += 1
            room = capacity - size
            if not len(have):
                groups.append(([(size, 1)], int(left[size])))  # nothing fits beside it
                left[size] = 0
                break
            mate = int(have[-1])
            # A pair is best if it fills the sequence, if no third piece fits, or if its second
            # piece is at least as long as any two that fit instead (and three never do).
            sure = mate == room or smallest[:2].sum() > room or len(smallest) < 2
            if not sure and (len(smallest) < 3 or smallest.sum() > room):
                sure = _largest_pair(have, left, room) <= mate
            if not sure:
                break
            times = int(left[size] // 2 if mate == size else min(left[size], left[mate]))
            groups.append(([(size, 1), (mate, 1)], times))
            left[size] -= times
            left[mate] -= times
    open_: dict[int, list[tuple[list[tuple[int, int]], int]]] = {}
    for size in range(capacity, 0, -1):
        n = int(left[size])
        while n:
            room = min((r for r in open_ if r >= size), default=capacity)
            held = open_.get(room)
            content, times = held.pop() if held else ([], n)
            if held is not None and not held:
                del open_[room]
            each = min(n, room // size)
            used = min(times, n // each)
            if content and times > used:
                open_.setdefault(room, []).append((content, times - used))
            open_.setdefault(room - each * size, []).append((content + [(size, each)], used))
            n -= used * each
    groups += [g for held in open_.values() for g in held]
    rows, number, sequence = [], np.zeros(capacity + 1, dtype=np.int64), 0
    for content, times in groups:
        offset = 0
        for size, each in content:
            rows.append((size, number[size], each, offset, sequence))
            number[size] += each * times
            offset += size * each
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T
    return Plan(*table, sequence)


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece", "start")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, from their column ``length`` (1 to capacity).

    ``pieces`` is read several times, so it should be a stored table.  ``order`` names columns that
    tell pieces apart; pieces equal in all of them must be interchangeable.
    """
    sizes = pieces.groupBy("length").count().collect()  # at most one row per length
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for r in sizes:
        counts[r["length"]] = r["count"]
    plan = plan_sequences(counts, capacity)
    # A frequent length is numbered in many small groups, each of which knows how many came before.
    spread = int(counts.sum() // NUMBERED_TOGETHER) + 1
    part = F.pmod(F.xxhash64(*order), F.lit(spread)).alias("_part")
    parted = pieces.select("*", part)
    before = parted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "length", "_part",
        (F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")).alias("_before"),
    )
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(*order))
    numbered = parted.withColumn("_row", within).join(before, ["length", "_part"]).withColumn(
        "_number", F.col("_before") + F.col("_row") - 1
    )
    names = pieces.columns
    schema = T.StructType(list(pieces.schema.fields) + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    reach = int(counts.max(initial=0)) + 1
    keys = plan.length * reach + plan.first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_number"))
            row = np.searchsorted(keys, length * reach + number, side="right") - 1
            ahead = number - plan.first[row]
            sequence = plan.sequence[row] + ahead // plan.each[row]
            offset = plan.offset[row] + ahead % plan.each[row] * length
            cols = [batch.column(c) for c in names] + [pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(cols, names=schema.names)

    return numbered.select(*names, "_number").mapInArrow(run, schema)


def packing_table(
    docs: DataFrame, ranks: str, capacity: int = CAPACITY, added: tuple[tuple[str, int], ...] = ()
) -> DataFrame:
    """Where each piece of each document lies, with a CRC-32 of its token ids instead of the ids.

    Null and empty texts are packed as their end id alone.  Repeated rows are packed as often as they
    occur.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "pieces")
    cut = cut_documents(docs, ranks, capacity, added=added)
    cut.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(folder)
    return assign_sequences(spark.read.parquet(folder), capacity, ("doc_id", "piece", "start", "ids_crc32"))
