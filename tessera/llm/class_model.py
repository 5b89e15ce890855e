"""A class-based n-gram language model: exchange clustering, class transitions, word emissions.

All words of all training texts are counted.  The most frequent words are clustered into classes by
the exchange algorithm, which moves one word at a time to the class that raises the likelihood of
the class bigrams most.  Every other word that tasks know then joins the class that fits the classes
of its neighbours best.  The remaining words share one more class, and text ends are a class of their
own.  A word's probability is that of its class after the previous word's class, times that of the
word within its class.

Tasks know the words above a frequency that keeps their table below a fixed size.  The rarer words of
each text, which grow with the data, meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import Words, segment_sums, slices, split_words
from tessera.session import new_run_dir

#: Words that the exchange algorithm moves between classes.
CLUSTERED_WORDS = 1_500
CLASSES = 48
#: At most so many words have their counts and classes known to every task; the others are joined.
KNOWN_WORDS = 300_000
#: Neighbours of this many occurrences tell the class of a word.
MIN_OCCURRENCES = 3
SMOOTHING = 0.1
#: Stands for the end of a text among the counted words; no word is empty.
END = ""


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, falls into a fold (a null id counts as empty)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``text``, A-Z in lower case; the word ``""`` counts the texts."""
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            n = np.append(np.bincount(words.codes, minlength=len(words.vocab)), batch.num_rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([words.vocab, pa.array([END])]), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(run, schema).groupBy("word").agg(F.sum("n").alias("n"))


def _token_ids(words: Words, known: pa.Array, end: int, other: int) -> np.ndarray:
    """Positions of all tokens in ``known``, with ``end`` after each text and ``other`` elsewhere."""
    ids = pc.fill_null(pc.index_in(words.vocab, value_set=known), other).to_numpy(zero_copy_only=False)
    return np.insert(ids[words.codes].astype(np.int64), words.starts[1:], end)


_PAIRS = T.StructType([T.StructField("pair", T.LongType()), T.StructField("n", T.LongType())])


def bigram_counts(texts: DataFrame, known: pa.Array, kind: np.ndarray | None = None) -> np.ndarray:
    """How often each token follows each other one: ``known`` words, then any other word, then a
    text's end, which also stands before each text.  With ``kind``, the kind of each of these tokens,
    kinds are counted instead.  The table has a fixed size."""
    kind = np.arange(len(known) + 2) if kind is None else kind
    size = int(kind.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            ids = kind[_token_ids(words, known, len(known) + 1, len(known))]
            total += np.bincount(np.append(kind[-1], ids[:-1]) * size + ids, minlength=size * size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], names=["pair", "n"])

    table = texts.select("text").mapInArrow(run, _PAIRS).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size, dtype=np.float64)
    out[table["pair"].to_numpy()] = table["n"].to_numpy()
    return out.reshape(size, size)


def joined_classes(texts: DataFrame, known: pa.Array, of: np.ndarray, mass: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """The classes of the ``known`` words that the exchange algorithm did not place.

    ``of`` holds the classes of the first words, of any other word and of the end; ``mass`` is how often
    each class occurs, and ``transition`` the log10 probability of a class after a class.  A word goes
    where its neighbours' classes are likeliest.
    """
    size, placed = len(mass), len(of) - 2
    kind = np.concatenate([of[:placed], np.full(len(known) - placed, of[-2]), of[-2:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            ids = _token_ids(words, known, len(known) + 1, len(known))
            own = np.flatnonzero((ids >= placed) & (ids < len(known)))
            classes = kind[np.append(ids, len(known) + 1)]
            # The class before a word, and the one after it.  Before a text stands an end.
            pairs = np.concatenate([ids[own] * 2 * size + classes[own - 1], (ids[own] * 2 + 1) * size + classes[own + 1]])
            pair, n = np.unique(pairs, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = np.vstack([transition[:, :CLASSES] - np.log10(np.maximum(mass[:CLASSES], 1)), transition[:CLASSES].T])
        table = pa.Table.from_batches(batches, pa.schema([("word", pa.int64()), ("side", pa.int64()), ("n", pa.int64())]))
        word, at = np.unique(table["word"].to_numpy(), return_inverse=True)
        score = np.zeros((len(word), CLASSES))
        n, side = table["n"].to_numpy(), table["side"].to_numpy()
        for s in range(2 * size):
            rows = np.flatnonzero(side == s)
            score[at[rows]] += n[rows, None] * likely[s]
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(score.argmax(1))], names=["pair", "n"])

    counted = texts.select("text").mapInArrow(run, _PAIRS).groupBy("pair").agg(F.sum("n").alias("n"))
    sides = counted.select(F.floor(F.col("pair") / (2 * size)).alias("word"), (F.col("pair") % (2 * size)).alias("side"), "n")
    chosen = sides.repartition("word").mapInArrow(choose, _PAIRS).toArrow()  # at most one row per known word
    kind[chosen["pair"].to_numpy()] = chosen["n"].to_numpy()
    return kind


def frequent_words(counts: DataFrame, most: int = KNOWN_WORDS) -> tuple[pa.Array, np.ndarray]:
    """The words above the lowest frequency that at most ``most`` words reach, and their counts, most
    frequent first.  The frequency comes from a table of how many words have each count."""
    words = counts.where(F.col("word") != END)
    sizes = words.groupBy("n").agg(F.count(F.lit(1)).alias("words"))
    reached = sizes.withColumn("reached", F.sum("words").over(Window.orderBy(F.desc("n"))))
    least = reached.where(F.col("reached") <= most).agg(F.min("n")).first()[0]
    top = words.where(F.col("n") >= least if least is not None else F.lit(False)).toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")])
    return pa.concat_arrays([pa.array([], pa.string()), *top["word"].cast(pa.string()).chunks]), top["n"].to_numpy()


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 4) -> np.ndarray:
    """Class of each token of ``pairs``; the last two tokens keep classes of their own.

    Words start in classes by turns, most frequent first.  Each sweep takes every word out of its
    class and puts it where the likelihood is highest; sweeps end early once no word moves.
    """
    tokens = len(pairs)
    words = tokens - 2
    of = np.append(np.arange(words) % classes, [classes, classes + 1])
    member = np.zeros((tokens, classes + 2))
    member[np.arange(tokens), of] = 1
    table = member.T @ pairs @ member
    after, before = pairs @ member, pairs.T @ member
    for _ in range(sweeps):
        moved = 0
        for w in range(words):
            old, own = of[w], pairs[w, w]
            out, into = after[w].copy(), before[w].copy()
            out[old] -= own
            into[old] -= own
            table[old] -= out
            table[:, old] -= into
            table[old, old] -= own
            left, right = table.sum(1), table.sum(0)
            gain = (_xlogx(table + out) - _xlogx(table)).sum(1) + (_xlogx(table + into[:, None]) - _xlogx(table)).sum(0)
            both = np.diag(table)
            gain += _xlogx(both + out + into + own) + _xlogx(both) - _xlogx(both + out) - _xlogx(both + into)
            n_out, n_in = out.sum() + own, into.sum() + own
            gain -= _xlogx(left + n_out) - _xlogx(left) + _xlogx(right + n_in) - _xlogx(right)
            new = int(np.argmax(gain[:classes]))
            table[new] += out
            table[:, new] += into
            table[new, new] += own
            if new != old:
                of[w] = new
                after[:, old] -= pairs[:, w]
                after[:, new] += pairs[:, w]
                before[:, old] -= pairs[w]
                before[:, new] += pairs[w]
                moved += 1
        if not moved:
            break
    return of


@dataclass
class ClassModel:
    """What tasks need to score texts; ``words`` are the most frequent first, the end excluded."""

    words: pa.Array
    counts: np.ndarray
    of_word: np.ndarray  # class of each word, of any other word, and of the end
    transition: np.ndarray  # log10 probability of a class after a class
    mass: np.ndarray  # per class, what emission counts are divided by
    tokens: int
    distinct: int
    ends: int


def train_class_model(texts: DataFrame, counts: DataFrame) -> ClassModel:
    """``counts`` are the stored word counts of ``texts``."""
    total = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words"), F.sum(F.when(F.col("word") == END, F.col("n"))).alias("ends")).first()
    tokens, ends = total["tokens"] or 0, total["ends"] or 0
    words, n = frequent_words(counts)
    core = words[:CLUSTERED_WORDS]
    pairs = bigram_counts(texts, core)
    of = exchange_classes(pairs, CLASSES)
    size = CLASSES + 2
    member = np.zeros((len(of), size))
    member[np.arange(len(of)), of] = 1
    table = member.T @ pairs @ member
    del pairs, member
    told = int(np.searchsorted(-n, -MIN_OCCURRENCES, side="right"))  # words with enough occurrences
    if told > len(core):
        kind = joined_classes(texts, words[:told], of, table.sum(0), _transitions(table))
        of = np.concatenate([kind[:-2], np.full(len(words) - told, CLASSES), kind[-2:]])
        table = bigram_counts(texts, words, of)
    else:
        of = np.concatenate([of[:-2], np.full(len(words) - len(core), CLASSES), of[-2:]])
    held = np.bincount(of[:-2], weights=n + SMOOTHING, minlength=size)
    held[CLASSES] += tokens - ends - n.sum() + SMOOTHING * (max(total["words"] - 1 - len(words), 0) + 1)
    held[CLASSES + 1] = ends + SMOOTHING
    return ClassModel(words, n, of, _transitions(table), held, tokens, total["words"], ends)


def _transitions(table: np.ndarray) -> np.ndarray:
    """Smoothed log10 probabilities of each class after each class."""
    prior = (table.sum(0) + 1) / (table.sum() + len(table))
    return np.log10((table + prior) / (table.sum(1, keepdims=True) + 1))


def score_texts(docs: DataFrame, counts: DataFrame, model: ClassModel, keep: list[str]) -> DataFrame:
    """``keep`` columns of ``docs`` with n_tokens, n_known, train_tokens, base_score and score.

    ``base_score`` adds up smoothed unigram log10 probabilities and ``score`` those of the class
    model.  A null text counts as an empty one, whose only token is its end.
    """
    spark = docs.sparkSession
    floor = np.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    added = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType()), ("rare", T.ArrayType(T.StringType()))]
    schema = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, t) for n, t in added])
    log_count = np.log10(np.append(model.counts, [0, model.ends]) + SMOOTHING)
    log_mass = np.log10(np.maximum(model.mass, SMOOTHING))  # classes may be empty

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = len(model.words)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            ids = _token_ids(words, model.words, last + 1, last)
            starts = words.starts + np.arange(len(words.starts))
            rare = ids == last
            count = np.where(rare, 0.0, log_count[ids])  # those of rare words are added by the join
            kind = model.of_word[ids]
            step = model.transition[np.append(model.of_word[-1], kind[:-1]), kind]
            lost = np.insert(words.codes, words.starts[1:], 0)[rare]
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(rare))[starts].astype(np.int32), words.vocab.take(pa.array(lost)))
            known = ~rare & (log_count[ids] > np.log10(SMOOTHING))
            cols = [np.diff(starts), segment_sums(known.astype(np.int64), starts), segment_sums(count - floor, starts), segment_sums(count + step - log_mass[kind], starts)]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [pa.array(c) for c in cols] + [lists], names=schema.names)

    folder = new_run_dir(spark, "scored")
    docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    scored = spark.read.parquet(folder)
    rest = (
        scored.select("_row", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("_row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_more"), F.count("n").alias("_known"))
    )
    more, known = F.coalesce("_more", F.lit(0.0)), F.coalesce("_known", F.lit(0))
    return scored.drop("rare").join(rest, "_row", "left").select(
        *keep, "n_tokens", (F.col("n_known") + known).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )


def language_model_table(docs: DataFrame, folds: int = 10) -> DataFrame:
    """Score every document with a model of those outside fold 0, which is held out.

    Null and empty texts hold their end alone.  Repeated rows count and appear as often as they occur.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    held = in_fold(F.col("doc_id"), folds, 0)
    training = docs.where(~held).select("text")
    folder = new_run_dir(spark, "word-counts")
    word_counts(training).write.parquet(folder)
    counts = spark.read.parquet(folder)
    model = train_class_model(training, counts)
    return score_texts(docs.select("doc_id", "text", held.alias("held_out")), counts, model, ["doc_id", "held_out"])
