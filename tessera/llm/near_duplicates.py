"""Group near-duplicate texts: a similarity join on word shingles with Bayesian pruning.

Texts are sets of runs of five words.  Two texts are linked if the Jaccard similarity of their sets
is at least 0.8.

* Equal texts count as one text from the start, however many copies there are.
* Each text gets 160 MinHash values of one byte.  Texts that agree in one of 32 bands of five values
  meet in a bucket; a pair at the threshold is missed with a probability of 3 in a million.
* Within a bucket, pairs are compared 32 values at a time.  A pair is dropped as soon as the
  posterior probability that it reaches the threshold is below ``DOUBT``.
* The rest is verified on the exact sets.  A pair that meets in several buckets counts in the first.

A bucket is cut into groups, and each two groups of it meet in one task, so no task holds a large
bucket.  Tasks return link counts and one link per text to its local component, never all pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import Words, own_names, slices, split_words
from tessera.operators.graph import connected_components
from tessera.session import new_run_dir

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 32, 5
VALUES = BANDS * ROWS
STEP = 32
#: Pairs below this posterior probability of being similar are dropped.
DOUBT = 1e-6
#: Texts of a bucket that meet in one task come from two groups of about this size.
GROUP = 400
PAIRS_TOGETHER = 400_000
FILTER_BITS = 1 << 24


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the word runs of all texts in a row, and the texts' bounds.

    A text of fewer than five words has one run, of all its words; texts without words are alike.
    """
    words: Words = split_words(texts)
    value = np.fromiter(map(_word_hash, words.vocab.to_pylist()), dtype=np.uint64, count=len(words.vocab))
    size = np.diff(words.starts)
    runs = np.maximum(size - SHINGLE + 1, 1)
    bounds = np.append(0, np.cumsum(runs))
    at = np.repeat(words.starts[:-1] - bounds[:-1], runs) + np.arange(bounds[-1])
    left = np.repeat(words.starts[1:], runs) - at
    flat = np.append(value[words.codes], np.zeros(SHINGLE, np.uint64))
    mix = np.full(len(at), 0x243F6A8885A308D3, dtype=np.uint64)
    for k in range(SHINGLE):
        mix = (mix ^ np.where(left > k, flat[at + k], np.uint64(0))) * np.uint64(0x9E3779B97F4A7C15)
        mix ^= mix >> np.uint64(32)
    return mix, bounds


def _word_hash(word: str) -> int:
    import xxhash

    return xxhash.xxh3_64_intdigest(word)


def signatures(mix: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash values of each text, cut to one byte."""
    rng = np.random.default_rng(5)
    factor, shift = (rng.integers(0, 2**32, VALUES, dtype=np.uint32) | np.uint32(k) for k in (1, 0))
    short = (mix >> np.uint64(32)).astype(np.uint32)
    out, work = np.empty((len(bounds) - 1, VALUES), dtype=np.uint8), np.empty_like(short)
    for k in range(VALUES):
        np.multiply(short, factor[k], out=work)
        work += shift[k]
        least = np.minimum.reduceat(work, bounds[:-1])
        out[:, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
    return out


@functools.cache
def least_matches(threshold: float = SIMILAR, doubt: float = DOUBT) -> dict[int, int]:
    """After how many compared values a pair needs how many equal ones to stay.

    The similarity has a uniform prior.  Unequal values agree in their byte once in 256 times.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    agree = grid + (1 - grid) / 256
    out = {}
    for n in range(STEP, VALUES + 1, STEP):
        for m in range(n + 1):
            likely = m * np.log(agree) + (n - m) * np.log1p(-agree)
            likely = np.exp(likely - likely.max())
            if likely[grid >= threshold].sum() >= doubt * likely.sum():
                out[n] = m
                break
    return out


def surviving_pairs(values: np.ndarray, band: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs that are surely not similar, and those that meet in an earlier band."""
    equal = np.zeros(len(left), dtype=np.int64)
    for n, least in least_matches().items():
        part = slice(n - STEP, n)
        equal += (values[left, part] == values[right, part]).sum(1)
        stay = equal >= least
        left, right, equal = left[stay], right[stay], equal[stay]
    shared = (values[left] == values[right]).reshape(-1, BANDS, ROWS).all(2)
    first = shared.any(1) & (shared.argmax(1) == band[left])
    return left[first], right[first]


def _similar(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of sets reach the threshold, exactly; ``left`` is sorted."""
    size = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    bounds = np.append(0, np.cumsum(size))
    inside = np.zeros(codes.max() + 1, dtype=bool)
    out = np.zeros(len(left), dtype=bool)
    cuts = np.append(np.flatnonzero(np.diff(left, prepend=-1)), len(left))
    for a, b in zip(cuts[:-1], cuts[1:]):
        own, others = codes[bounds[left[a]] : bounds[left[a] + 1]], right[a:b]
        inside[own] = True
        widths = size[others]
        ends = np.append(0, np.cumsum(widths))
        at = np.repeat(bounds[others] - ends[:-1], widths) + np.arange(ends[-1])
        both = np.add.reduceat(inside[codes[at]], ends[:-1], dtype=np.int64)
        out[a:b] = both >= SIMILAR * (len(own) + widths - both) - 1e-9
        inside[own] = False
    return out


def _local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Cut sorted rows into whole meetings, with all pairs of texts that a meeting is for."""
    rest: pa.Table | None = None
    for batch in _with_end(batches):
        table = rest if batch is None else pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
        if table is None or not table.num_rows:
            continue
        key = np.stack([table[c].to_numpy() for c in ("bucket", "low", "high")], axis=1)
        starts = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
        whole = table.num_rows if batch is None else int(starts[-1])
        rest = table.slice(whole)
        starts = np.append(starts[starts < whole], whole)
        size = np.diff(starts)
        cuts = np.flatnonzero(np.diff(np.cumsum(size * size) // PAIRS_TOGETHER)) + 1 if len(size) else []
        for a, b in zip([0, *cuts], [*cuts, len(size)]):
            first, last = starts[a], starts[b]
            if first == last:
                continue
            partners = np.repeat(starts[a + 1 : b + 1], size[a:b]) - np.arange(first, last) - 1
            left = np.repeat(np.arange(last - first), partners)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
            part = table.slice(first, last - first)
            group, low, high = (part[c].to_numpy() for c in ("group", "low", "high"))
            met = (low == high)[left] | (group[left] != group[right])
            yield part, left[met], right[met]


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _by_meeting(df: DataFrame, run: Callable, schema: str) -> DataFrame:
    keys = ["bucket", "low", "high"]
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _values(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["values"].to_pylist()), dtype=np.uint8).reshape(-1, VALUES)


def _doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts that have a pair to verify in their meeting."""
    for part, left, right in _meetings(batches):
        left, right = surviving_pairs(_values(part), part["band"].to_numpy(), left, right)
        yield from part.take(pa.array(np.union1d(left, right).astype(np.int64))).to_batches()


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text and meeting, its links and the first text of its local component."""
    for part, left, right in _meetings(batches):
        left, right = surviving_pairs(_values(part), part["band"].to_numpy(), left, right)
        if not len(left):
            continue
        sets = [np.frombuffer(s, dtype=np.uint64) for s in part["runs"].to_pylist()]
        true = _similar(sets, left, right)
        left, right = left[true], right[true]
        links = np.bincount(left, minlength=len(sets)) + np.bincount(right, minlength=len(sets))
        linked = np.flatnonzero(links)
        node = part["node"].to_numpy()
        cols = [node[linked], links[linked].astype(np.int64), node[_local_roots(len(sets), left, right)[linked]]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in cols], names=["node", "links", "root"])


def _mapped(df: DataFrame, name: str, compute: Callable[[np.ndarray, np.ndarray], list[bytes]], wanted: np.ndarray | None = None) -> DataFrame:
    """(node, ``name``) with bytes that ``compute`` makes of the word runs of each text.

    With ``wanted``, a table of bits from ``_node_filter``, texts whose bit is unset are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, first = np.unique(batch.column("node").to_numpy(), return_index=True)
            if wanted is not None:
                slot = batch.column("node").to_numpy()[first] % (len(wanted) * 32)
                first = first[(wanted[slot // 32] >> (slot % 32)) & 1 == 1]
            batch = batch.take(pa.array(first))
            if batch.num_rows:
                made = compute(*shingles(batch.column("text")))
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(made, pa.binary())], names=["node", name])

    schema = T.StructType([T.StructField("node", T.LongType()), T.StructField(name, T.BinaryType())])
    return df.select("node", "text").mapInArrow(run, schema)


def _node_filter(nodes: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` bits in which those of ``nodes`` are set.

    It spares most texts a shuffle.  Some texts pass in vain, which the join that follows drops.
    """
    slot = F.pmod("node", F.lit(FILTER_BITS))
    bits = nodes.select((slot / 32).cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 32).cast("int")).alias("bit"))
    table = bits.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    out = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    out[table["word"].to_numpy(np.int64)] = table["bits"].to_numpy(np.int64)
    return out


def link_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between different texts: (node, links) and (node, component) of all texts with links.

    ``docs`` has ``text`` and ``node``, a number for each different text.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "signatures")
    _mapped(docs, "values", lambda mix, bounds: [row.tobytes() for row in signatures(mix, bounds)]).write.parquet(folder)
    stored = spark.read.parquet(folder).dropDuplicates(["node"])
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("values", b * ROWS + 1, ROWS)) for b in range(BANDS)])
    buckets = stored.select("node", F.posexplode(bands).alias("band", "bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = F.ceil(F.col("n") / GROUP).cast("int")
    met = (
        buckets.join(shared, "bucket")
        .withColumn("groups", groups)
        .withColumn("group", F.pmod(F.xxhash64("node"), F.col("groups")).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("other"))
        .select("node", "band", "bucket", "group", F.least("group", "other").alias("low"), F.greatest("group", "other").alias("high"))
    )
    layout = "node long, band int, bucket long, group int, low int, high int, values binary"
    doubtful_folder = new_run_dir(spark, "pairs")
    _by_meeting(met.join(stored, "node"), _doubtful, layout).write.parquet(doubtful_folder)
    doubtful = spark.read.parquet(doubtful_folder)
    nodes = doubtful.select("node").distinct()
    if nodes.count() * 4 <= FILTER_BITS:
        wanted = _node_filter(nodes)
    else:  # the table would be too full to spare many texts
        docs, wanted = docs.join(nodes, "node", "left_semi"), None
    sets = _mapped(docs, "runs", lambda mix, bounds: [np.unique(mix[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])], wanted)
    sets = sets.dropDuplicates(["node"])
    found_folder = new_run_dir(spark, "links")
    _by_meeting(doubtful.join(sets, "node"), _verified, "node long, links long, root long").write.parquet(found_folder)
    found = spark.read.parquet(found_folder)
    return found.groupBy("node").agg(F.sum("links").alias("links")), connected_components(found, "node", "root")


def with_node(docs: DataFrame) -> DataFrame:
    """(doc_id, text, node); a null text counts as an empty one."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("node"))


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, links, class_size.

    A class holds all documents connected by links or equal text; class_id is its smallest doc_id.
    ``links`` is the number of other, different texts that are similar to the document's text.
    Repeated rows are documents of their own in the same class.
    """
    marked = with_node(docs)
    links, components = link_texts(marked)
    rows = marked.select("doc_id", "node").join(components, "node", "left").withColumn("class", F.coalesce("component", "node"))
    classes = rows.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return (
        rows.join(links, "node", "left")
        .join(classes, "class")
        .select("doc_id", "class_id", F.coalesce("links", F.lit(0)).alias("links"), "class_size")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with its columns as they are."""
    marked = with_node(docs)
    _, components = link_texts(marked)
    rows = marked.select("doc_id", "node").join(components, "node", "left").withColumn("class", F.coalesce("component", "node"))
    first = rows.groupBy("class").agg(F.min(F.struct("doc_id", "node")).alias("kept"))
    doc, node, again = own_names(docs, "_id", "_node", "_again")
    kept = first.select(F.col("kept.doc_id").alias(doc), F.col("kept.node").alias(node))
    times = rows.groupBy("doc_id", "node").count().select(F.col("doc_id").alias(doc), F.col("node").alias(node), (F.col("count") > 1).alias(again))
    kept = kept.join(times, kept[doc].eqNullSafe(times[doc]) & (kept[node] == times[node])).select(kept[doc], kept[node], again)
    hashed = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept[doc]) & (hashed == kept[node]))
    # Only rows that occur more than once need to meet.
    own = [docs[c] for c in docs.columns]
    return found.where(~F.col(again)).select(*own).union(found.where(F.col(again)).dropDuplicates([doc, node]).select(*own))
