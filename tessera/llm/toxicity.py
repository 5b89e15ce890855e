"""Find insults with a string-kernel support vector machine.

The kernel compares words by the letter triples that they share in order, gaps allowed: a triple
counts less the wider it is spread.  So an insult is still close to its inflected, compounded or
stretched forms.  Letters alone count: signs inside a word are skipped, digits stand for the letters
they resemble, and letters spaced out one by one are read as a word.

Landmarks are word starts that toxic training texts hold more often than others: by occurring at all,
or only by occurring repeatedly, as a word part does that ordinary texts use now and then.  The Nyström
method turns kernel values into features: the values of a word with all landmarks, times the inverse
square root of the landmarks' values among themselves, are its coordinates.  Powers of the kernel are
kernels too, and tell near copies of an insult from words that merely resemble it.  Each word counts
for the landmark it is nearest to, with its coordinates there.  Their sums over the words of a text
are the features on which a linear machine is trained.  Labels belong to texts, not to
landmarks: the suspicious landmarks of a toxic text, or else the worst one, stand for it, and are
chosen anew after each training round.  Variants of the landmarks with a letter inserted join the
training.  A text's score comes from its worst landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrow_text import Words, add_columns, keep_rows, slices, split_words
from tessera.llm.class_model import in_fold
from tessera.llm.samples import labelled_sample
from tessera.session import new_run_dir

#: At most this many labelled documents train the machine.
SAMPLE_ROWS = 12_000
STEM_LETTERS = (3, 4, 5, 6, 7)
TOXIC_FROM = 0.7
#: Log likelihood ratio from which a word start counts as telling.
EVIDENCE = 9
#: Numbers of occurrences in a text at which a word start may begin to tell.
LEVELS = (1, 2, 3)
#: More words than this that resemble one landmark say no more about a text.
ENOUGH = 4.0
#: A gap of one letter in a triple halves its weight.
DECAY = 0.5
#: Words below this kernel value, as a share of a landmark's own one, count as harmless.
CLOSE = 0.45
#: Powers of the kernel, each of which gives a coordinate.
POWERS = (1, 4, 12, 40)
#: Directions in which landmarks differ less than this are noise.
FLAT = 1e-3
#: Kernel values that are held at a time.
BLOCK = 4_000_000
#: Spaced-out letters are read as one word from this many on.
SPELLED = 4
#: Start of the fit that turns evidence into probabilities.
SCALE = np.array([2.0, 0.0])
_START, _END = 1, 0
_TRIPLES = [(1, 2, 1.0), (1, 3, DECAY), (2, 3, DECAY), (1, 4, DECAY**2), (2, 4, DECAY**2), (3, 4, DECAY**2)]
#: Digits and signs that are read as the letter they resemble.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}


def _letter_codes() -> np.ndarray:
    """Codes 2 to 27 for a-z, 28 to 63 shared by all other letters, 0 for what is no letter."""
    out = np.zeros(0x110000, dtype=np.uint8)
    letters = np.array([c for c in range(128, 0x30000) if chr(c).isalpha()])
    out[letters] = 28 + letters % 36
    out[ord("a") : ord("z") + 1] = np.arange(2, 28)
    for sign, letter in LOOKALIKES.items():
        out[ord(sign)] = out[ord(letter)]
    return out


_CODES = _letter_codes()


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes of all lower-case words in a row, each as a start mark, its letters and an end
    mark, and where the words start and end."""
    codes = _CODES[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    size = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letter = codes > 0
    kept = np.append(0, np.cumsum(letter))[np.append(0, np.cumsum(size))]
    marks = np.repeat(kept, 2)[1:-1]
    flat = np.insert(codes[letter], marks, np.tile([_START, _END], len(words)))
    return flat, kept + 2 * np.arange(len(words) + 1)


def triples(flat: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(place of the first letter, triple, weight) for each way to pick three letters in order."""
    codes = flat.astype(np.int32)
    ended = np.cumsum(flat == _END)
    for j, k, weight in _TRIPLES:
        n = len(codes) - k
        if n <= 0:
            continue
        inside = np.flatnonzero(ended[:n] == ended[k:]) if k > 2 else np.flatnonzero((ended[:n] == ended[k:]) & (flat[:n] != _END))
        inside = inside[flat[inside] != _END]
        yield inside, codes[inside] << 12 | codes[inside + j] << 6 | codes[inside + k], weight


@dataclass
class Machine:
    """The landmarks that hold triple ``t`` are ``landmark[first[t]:first[t + 1]]``, each with its
    ``share``; ``screen`` is the highest share of each triple."""

    first: np.ndarray
    landmark: np.ndarray
    share: np.ndarray
    screen: np.ndarray
    weights: np.ndarray  # of each landmark's coordinates
    maps: np.ndarray  # from kernel values to coordinates, one matrix for each power
    bias: float = -1.0
    scale: np.ndarray = field(default_factory=SCALE.copy)  # of a text's worst margin, and 1

    def resemblance(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that resemble a landmark, the nearest one of each, and their coordinates there."""
        size = len(self.weights)
        if not len(words) or not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(POWERS)))
        flat, bounds = letters_of(words)
        owner = np.repeat(np.arange(len(words)), np.diff(bounds))
        bound, hits = np.zeros(len(words)), []
        for at, triple, weight in triples(flat):
            hit = self.screen[triple] > 0
            at, triple = owner[at[hit]], triple[hit]
            bound += np.bincount(at, weight * self.screen[triple], minlength=len(words))
            hits.append((at, triple, weight))
        near = np.flatnonzero(bound >= CLOSE)
        nearest, value = np.zeros(len(near), np.int64), np.zeros(len(near))
        coordinates = np.zeros((len(near), len(POWERS)))
        step = max(BLOCK // size, 1)
        for a in range(0, len(near), step):
            some = near[a : a + step]
            table = np.zeros(len(some) * size)
            for at, triple, weight in hits:
                low, high = np.searchsorted(at, [some[0], some[-1] + 1])
                place = np.searchsorted(some, at[low:high])
                real = some[place] == at[low:high]
                place, held = place[real], triple[low:high][real]
                times = self.first[held + 1] - self.first[held]
                ends = np.cumsum(times)
                entry = np.repeat(self.first[held] - ends + times, times) + np.arange(times.sum())
                table += np.bincount(np.repeat(place, times) * size + self.landmark[entry], weight * self.share[entry], minlength=len(table))
            table = table.reshape(len(some), size)
            nearest[a : a + step] = table.argmax(1)
            value[a : a + step] = table.max(1)
            np.minimum(table, 1.0, out=table)
            for i, power in enumerate(POWERS):
                coordinates[a : a + step, i] = np.einsum("ij,ij->i", table**power, self.maps[i][nearest[a : a + step]])
        real = value >= CLOSE
        return near[real], nearest[real], coordinates[real]

    def margins(self, landmark: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return (counts * self.weights[landmark]).sum(1) + self.bias

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margins * self.scale[0] + self.scale[1], -30, 30)))


def _machine(stems: list[str]) -> Machine:
    """Kernel tables for landmarks that are word starts."""
    flat, bounds = letters_of(stems)
    owner = np.repeat(np.arange(len(stems)), np.diff(bounds))
    parts = [(triple.astype(np.int64) * len(stems) + owner[at], np.full(len(at), weight)) for at, triple, weight in triples(flat)] if stems else []
    if not parts:
        return Machine(np.zeros((1 << 18) + 1, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(1 << 18), np.zeros((0, len(POWERS))), np.zeros((len(POWERS), 0, 0)))
    pair, weight = (np.concatenate(x) for x in zip(*parts))
    pair, place = np.unique(pair, return_inverse=True)
    share, (triple, landmark) = np.bincount(place, weight), np.divmod(pair, len(stems))
    own = np.bincount(landmark, share**2, minlength=len(stems))
    among = _among(triple, landmark, share / np.sqrt(own)[landmark], len(stems))
    maps = np.stack([nystrom_map(among, np.sqrt(own), power) for power in POWERS])
    share /= own[landmark]
    screen = np.zeros(1 << 18)
    np.maximum.at(screen, triple, share)
    return Machine(np.searchsorted(triple, np.arange((1 << 18) + 1)), landmark, share, screen, np.zeros((len(stems), len(POWERS))), maps)


def _among(triple: np.ndarray, landmark: np.ndarray, share: np.ndarray, size: int) -> np.ndarray:
    """Kernel values of all landmarks with each other, 1 with themselves; entries are sorted by triple."""
    out = np.zeros((size, size))
    starts = np.flatnonzero(np.append(True, triple[1:] != triple[:-1]))
    for a, b in zip(starts, np.append(starts[1:], len(triple))):
        out[np.ix_(landmark[a:b], landmark[a:b])] += np.outer(share[a:b], share[a:b])
    return out


def nystrom_map(among: np.ndarray, length: np.ndarray, power: int) -> np.ndarray:
    """The inverse square root of the landmarks' kernel values, raised to a power.

    Kernel values of words are shares of a landmark's own one, so each is scaled by the landmark's
    length before and after.
    """
    values, directions = np.linalg.eigh(among**power)
    root = np.where(values > FLAT, 1 / np.sqrt(np.maximum(values, FLAT)), 0)
    return (directions * root) @ directions.T * (length[None, :] / length[:, None]) ** power


def _spelled_out(words: Words) -> tuple[list[str], np.ndarray]:
    """Words spelled with a space after each letter, and the texts that hold them."""
    single = pc.match_substring_regex(words.vocab, r"^[^\pL\pN]*\pL[^\pL\pN]*$").to_numpy(zero_copy_only=False)
    hit = single[words.codes] if len(words.codes) else np.zeros(0, bool)
    owner = words.owner()
    start = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & (np.append(-1, owner[:-1]) == owner)))
    if not len(start):
        return [], start
    run = np.cumsum(np.bincount(start, minlength=len(hit)))
    size = np.bincount(run[hit], minlength=len(start) + 1)[1:]
    long = np.flatnonzero(size >= SPELLED)
    return ["".join(words.vocab.take(pa.array(words.codes[start[i] : start[i] + size[i]])).to_pylist()) for i in long], owner[start[long]]


def landmark_counts(texts: pa.Array, machine: Machine) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, landmark, counts): the summed coordinates of a text's words that are nearest to a landmark."""
    words = split_words(pc.utf8_lower(texts))
    spelled, holder = _spelled_out(words)
    n, size = len(words.vocab), max(len(machine.weights), 1)
    chosen, nearest, coordinates = machine.resemblance(words.vocab.to_pylist() + spelled)
    place = np.full(n + len(spelled), -1)
    place[chosen] = np.arange(len(chosen))
    at = np.flatnonzero(place[words.codes] >= 0)
    apart = np.flatnonzero(place[n:] >= 0)
    text = np.append(words.owner()[at], holder[apart]).astype(np.int64)
    word = np.append(place[words.codes[at]], place[n:][apart])
    pair, back = np.unique(text * size + nearest[word], return_inverse=True)
    counts = [np.bincount(back, coordinates[word, i], minlength=len(pair)) for i in range(len(POWERS))]
    return pair // size, pair % size, np.minimum(np.stack(counts, axis=1), ENOUGH)


def toxic_probability(texts: pa.Array, machine: Machine) -> np.ndarray:
    """Score of each text; all texts without suspicious words get the same one."""
    text, landmark, counts = landmark_counts(texts, machine)
    worst, margin = np.full(len(texts), min(machine.bias, 0.0)), machine.margins(landmark, counts)
    np.maximum.at(worst, text[margin > 0], margin[margin > 0])
    return machine.probability(worst)


def _stem_counts(sample: DataFrame, found: dict[str, int]) -> DataFrame:
    """In how many toxic and other texts each word start occurs at least once, twice and so on.

    Toxic texts that have one of the starts ``found`` as often as it takes are left out.
    """
    names = [f"{kind}{k}" for kind in ("toxic", "other") for k in LEVELS]
    schema = T.StructType([T.StructField("stem", T.StringType())] + [T.StructField(n, T.LongType()) for n in names])
    stems, least = pa.array(list(found), pa.string()), np.array([*found.values(), 0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(pc.utf8_lower(batch.column("text")))
            label = batch.column("label").to_numpy(zero_copy_only=False)
            plain = pc.replace_substring_regex(words.vocab, r"[^\pL]", "")
            size = max(len(words.vocab), 1)
            pairs, times = np.unique(words.owner() * size + words.codes, return_counts=True)
            owner, code = pairs // size, pairs % size
            explained = np.zeros(batch.num_rows, dtype=bool)
            coded = {}
            for letters in STEM_LETTERS:
                starts = pc.utf8_slice_codeunits(plain, 0, letters).dictionary_encode()
                width = max(len(starts.dictionary), 1)
                seen, back = np.unique(owner * width + starts.indices.to_numpy(zero_copy_only=False)[code], return_inverse=True)
                count = np.bincount(back, times, minlength=len(seen))
                coded[letters] = starts.dictionary, seen // width, seen % width, count
                known = pc.fill_null(pc.index_in(starts.dictionary, value_set=stems), len(stems)).to_numpy(zero_copy_only=False)[seen % width]
                explained[seen[(known < len(stems)) & (count >= least[known])] // width] = True
            left = ~(explained & (label == 1))
            for letters, (starts, text, stem, count) in coded.items():
                full = pc.equal(pc.utf8_length(starts), letters)
                cols = [
                    np.bincount(stem[left[text] & (label[text] == k) & (count >= level)], minlength=len(starts)).astype(np.int64)
                    for k in (1, 0) for level in LEVELS
                ]
                yield pa.RecordBatch.from_arrays([starts] + [pa.array(c) for c in cols], names=schema.names).filter(full)

    return sample.mapInArrow(run, schema).groupBy("stem").agg(*[F.sum(n).alias(n) for n in names])


def choose_landmarks(sample: DataFrame) -> list[str]:
    """All word starts that clearly tell toxic texts from others, none of them the start of another one.

    Some tell by occurring at all, others only by occurring repeatedly, so each is judged by the
    number of occurrences at which it tells most.  Each pass takes the clearest ones.  The next pass
    leaves out the toxic texts that they explain, whose other words would only seem telling because
    they occur beside insults.  Passes end when none is left.
    """
    of = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = of.get(1, 0), of.get(0, 0)
    out: dict[str, int] = {}
    if not toxic or not other:
        return []

    def ratio(level: int) -> Column:
        """Likelihood ratio of the counts against equal shares in both classes."""
        t, o = F.col(f"toxic{level}"), F.col(f"other{level}")
        total = (t + o) / (toxic + other)
        value = t * F.log((t + 0.01) / (total * toxic)) + o * F.log((o + 0.01) / (total * other))
        return F.when((t >= 3) & (t * other > o * toxic), value).otherwise(0.0)

    clearest = F.array_max(F.array(*[F.struct(ratio(k).alias("ratio"), F.lit(-k).alias("level")) for k in LEVELS]))
    begun: set[str] = set()  # all starts of the chosen ones
    while True:
        counts = _stem_counts(sample, out).select("stem", clearest.alias("best")).select("stem", "best.*").where(F.col("ratio") > EVIDENCE)
        best = counts.orderBy(F.desc("ratio"), F.length("stem").desc(), "stem").collect()
        before = len(out)
        for r in best:
            starts = [r["stem"][:n] for n in STEM_LETTERS if n <= len(r["stem"])]
            if r["ratio"] > best[0]["ratio"] / 3 and r["stem"] not in begun and not any(s in out for s in starts):
                out[r["stem"]] = -r["level"]
                begun.update(starts)
        if len(out) == before:
            break
    return list(out)


def fit_machine(landmark: np.ndarray, counts: np.ndarray, labels: np.ndarray, weight: np.ndarray, size: int, ridge: float = 5e-4) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by Newton steps on its support vectors.

    Each row has the counts of one landmark.  Only the bias is shared, so a step solves one small
    system per landmark, however many there are.
    """
    width = counts.shape[1]
    w, bias = np.zeros((size, width)), 0.0
    sign = np.where(labels > 0, 1.0, -1.0)
    penalty = (ridge * weight.sum() + 1e-9) * np.eye(width)
    for _ in range(30):
        support = sign * ((counts * w[landmark]).sum(1) + bias) < 1
        own, x, y, share = landmark[support], counts[support], sign[support], weight[support]
        add = lambda values: np.bincount(own, values * share, minlength=size)
        square = np.stack([np.stack([add(x[:, i] * x[:, j]) for j in range(width)], axis=1) for i in range(width)], axis=1) + penalty
        both = np.stack([np.stack([add(x[:, i]), add(x[:, i] * y)], axis=1) for i in range(width)], axis=1)
        part = np.linalg.solve(square, both)
        rest = (both[:, :, :1] * part).sum((0, 1))
        new_bias = ((y * share).sum() - rest[1]) / (share.sum() + 1e-6 * weight.sum() - rest[0])
        new = part[:, :, 1] - part[:, :, 0] * new_bias
        if np.allclose(new, w, atol=1e-7) and abs(new_bias - bias) < 1e-7:
            break
        w, bias = (w + new) / 2, (bias + new_bias) / 2
    return w, float(bias)


def train_machine(docs: DataFrame, labels: DataFrame, allowed=None, rows: int = SAMPLE_ROWS) -> Machine:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) of at most ``rows`` documents."""
    folder = new_run_dir(docs.sparkSession, "labelled")
    labelled_sample(docs, labels, "toxic", rows, allowed).write.parquet(folder)
    sample = docs.sparkSession.read.parquet(folder)
    stems = choose_landmarks(sample)
    machine = _machine(stems)
    if not stems:
        return machine
    fields = [("doc", T.LongType()), ("label", T.IntegerType()), ("landmark", T.LongType())] + [(f"n{i}", T.DoubleType()) for i in range(len(POWERS))]
    schema = T.StructType([T.StructField(n, t) for n, t in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, landmark, counts = landmark_counts(batch.column("text"), machine)
            # Texts without a word near a landmark count with one harmless row.
            clean = np.setdiff1d(np.arange(batch.num_rows), text)
            pick = pa.array(np.append(text, clean))
            cols = [batch.column("doc_id").cast(pa.int64()).take(pick), batch.column("label").take(pick), pa.array(np.append(landmark, 0 * clean))]
            counts = np.vstack([counts, np.zeros((len(clean), len(POWERS)))])
            yield pa.RecordBatch.from_arrays(cols + [pa.array(c) for c in counts.T.copy()], names=schema.names)

    table = sample.select("doc_id", "text", "label").mapInArrow(run, schema).toPandas().sort_values(["doc", "landmark"])
    doc, label, landmark = (table[c].to_numpy() for c in ("doc", "label", "landmark"))
    counts = table[[f"n{i}" for i in range(len(POWERS))]].to_numpy()
    starts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(doc))))
    near, every = (counts != 0).any(1), np.arange(len(stems))
    suspicion = counts.sum(1)
    varied, changed = np.zeros(0, np.int64), np.zeros((0, len(POWERS)))
    for _ in range(4):
        worst = suspicion == np.maximum.reduceat(suspicion, starts)[text]
        use = np.flatnonzero((label == 0) | near & (worst | (suspicion > 0)))
        toxic = label[use] == 1
        share = np.where(toxic, 1 / max(toxic.sum(), 1), 1 / max((~toxic).sum(), 1)) * len(use)
        extra = np.full(len(changed), 0.1 * len(use) / max(len(changed), 1))
        machine.weights, machine.bias = fit_machine(
            np.append(landmark[use], varied), np.vstack([counts[use], changed]), np.append(label[use], np.ones(len(changed))),
            np.append(share, extra), len(stems),
        )
        suspicion = machine.margins(landmark, counts)
        sure = machine.margins(every, np.ones((len(stems), len(POWERS)))) > 0.5
        variants = [s[:i] + c + s[i:] for s, m in zip(stems, sure) if m for i in range(2, len(s)) for c in ("x", s[i])]
        _, varied, changed = machine.resemblance(variants)
    worst = np.maximum.reduceat(suspicion, starts)
    worst = np.where(worst > 0, worst, min(machine.bias, 0.0))
    machine.scale = _calibrate(np.stack([worst, np.ones(len(worst))], axis=1), label[starts])
    return machine


def _calibrate(x: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Weights that turn evidence into probabilities of label 1 (regularised logistic regression)."""
    ones = label.sum()
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (len(label) - ones + 2))
    w = SCALE.copy()
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 0.05 * np.eye(len(w))
        step = np.linalg.solve(h, x.T @ (target - p) - 0.05 * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def toxicity_table(docs: DataFrame, labels: DataFrame, folds: int = 3, held: int = 1) -> DataFrame:
    """Score every document with a machine that learned from the folds other than ``held``.

    A null text counts as an empty one and gets the score of texts without suspicious words.
    """
    machine = train_machine(docs, labels, ~in_fold(F.col("doc_id"), folds, held))
    added = T.StructType([T.StructField("score", T.DoubleType())])
    source = docs.select("doc_id", "text", in_fold(F.col("doc_id"), folds, held).alias("held_out"))
    scored = add_columns(source, "text", added, lambda texts: {"score": toxic_probability(texts, machine)}, ["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the limit, with their columns as they are."""
    machine = train_machine(docs, labels)
    return keep_rows(docs, "text", lambda texts: toxic_probability(texts, machine) < TOXIC_FROM)
