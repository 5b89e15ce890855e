"""Find personal data with fixed patterns and with contexts learned from them.

Fixed patterns find email addresses, IP addresses, card and phone numbers.  They are the seeds of a
bootstrap: the two words in front of a seed, or the only one of its line, are a lexical pattern with
the signs that touch the seed, and patterns and the values that
follow them form a graph.  Each round scores a pattern by the confidence of its values and a value by
its patterns.  Values of a kind that the fixed patterns miss (numbers and codes in unusual forms) are
reported as ``identifier`` where a pattern of high confidence stands in front of them.

Everything runs as DataFrame expressions.  Offsets count code points from 0, ends are exclusive.  The
quantifiers are possessive, so very long texts need no deep recursion, and places follow from running
sums over arrays, so time grows with the number of values n as n log n at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.arrow_text import own_names
from tessera.session import new_run_dir

KINDS = ["email", "ip", "card", "phone", "identifier"]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    #: Words with at least four digits in a row, which may hold signs that join codes.
    "identifier": r"(?:\G|(?<![A-Za-z0-9._/+-]))(?=[A-Za-z0-9._/+-]*[0-9]{4})[A-Za-z0-9._/+-]++",
}
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A pattern needs this many different seeds after it, and this score, to find new values.
MIN_SEEDS = 3
TRUSTED = 0.8
ROUNDS = 3
#: The end of a text before a value: two words of a line, or its first one, with signs up to the value.
_CONTEXT = r"(?:(?<!\S)\S+[^\S\n]+\S+|(?<=\n)[^\S\n]*\S*\pL\S*)(?=\s*\z)"
_SPAN = "array<struct<start:int,end:int,kind:int,value:string,left:string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once even if a function over array items needs it."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Each item of an integer array merged with all items before it.

    Every pass merges in the item at twice the distance of the last one, so an array takes as many
    passes as its size has binary digits.
    """
    def widen(done: Column, digit: Column) -> Column:
        distance = F.call_function("shiftleft", F.lit(1), digit)
        return F.transform(done, lambda v, i: F.when(i >= distance, merge(v, F.get(done, i - distance))).otherwise(v))

    return F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(values)))), values, widen)


def _worth_a_look(text: Column, kind: str) -> Column:
    """A cheap test that spares most texts the costly pattern."""
    if kind == "email":
        return text.contains("@")
    if kind == "phone":
        return text.contains("+")
    return text.rlike({"ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]", "identifier": "[0-9]{4}"}[kind])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _located(text: Column, kind: str) -> Column:
    """All valid matches of a kind with their places and contexts.

    Splitting by a pattern gives the text between its matches, from whose lengths follow the places.
    """
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("hit"), F.split(text, PATTERNS[kind], -1).alias("gap"))

    def spans(parts: Column, ends: Column) -> Column:
        def span(part: Column, i: Column) -> Column:
            end = F.get(ends, i)
            before = F.concat(F.when(i == 0, "\n").otherwise(""), F.right(part["gap"], F.lit(60)))  # a text starts a line
            left = F.lower(F.trim(F.regexp_extract(F.right(before, F.lit(60)), _CONTEXT, 0)))
            return F.struct(
                (end - F.length(part["hit"])).alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), part["hit"].alias("value"), left.alias("left")
            )

        return F.transform(parts, span)

    def placed(parts: Column) -> Column:
        sizes = F.transform(parts, lambda p: F.length(p["gap"]) + F.length(p["hit"]))
        return _once(_running(sizes, lambda a, b: a + b), lambda ends: spans(parts, ends))

    found = _once(F.filter(parts, lambda p: p["hit"].isNotNull()), placed)
    return F.when(_worth_a_look(text, kind), F.filter(found, lambda s: _valid(kind, s["value"]))).otherwise(F.array().cast(_SPAN))


def _apart(others: Column, base: Column) -> Column:
    """The spans of ``others`` that overlap none of ``base``.

    With all starts of ``base`` and ends of ``others`` in one order, a span overlaps if a base span that
    starts before its end reaches beyond its start.
    """
    event = lambda s, at, own, reach: F.struct(s[at].alias("at"), F.lit(own).alias("own"), reach.alias("reach"), s.alias("span"))
    events = F.array_sort(F.concat(
        F.transform(others, lambda o: event(o, "end", 0, F.lit(0))), F.transform(base, lambda b: event(b, "start", 1, b["end"]))
    ))

    def free(events: Column) -> Column:
        reach = _running(F.transform(events, lambda e: e["reach"]), F.greatest)
        both = F.arrays_zip(events.alias("event"), reach.alias("reach"))
        kept = F.filter(both, lambda e: (e["event"]["own"] == 0) & (e["reach"] <= e["event"]["span"]["start"]))
        return F.transform(kept, lambda e: e["event"]["span"])

    return F.when(F.size(others) > 0, _once(events, free)).otherwise(others)


def _trusted_contexts(texts: DataFrame) -> DataFrame:
    """(left): the contexts after which new identifiers are believed.

    A pattern's score is the mean confidence of the different values after it.  Seeds are certain;
    any other value is as certain as its best pattern.  A pattern without enough seeds scores 0.
    """
    seeds = texts.select(F.explode("base").alias("s")).select("s.left", "s.value", F.lit(1.0).alias("seed"))
    others = texts.select(F.explode("others").alias("s")).select("s.left", "s.value", F.lit(0.0).alias("seed"))
    edges = seeds.union(others).where("left <> ''").groupBy("left", "value").agg(F.max("seed").alias("seed"))
    # Only patterns with enough seeds can ever count.
    seeded = edges.groupBy("left").agg(F.sum("seed").alias("seeds")).where(F.col("seeds") >= MIN_SEEDS).select("left")
    folder = new_run_dir(texts.sparkSession, "contexts")
    edges.join(seeded, "left").write.parquet(folder)
    edges = texts.sparkSession.read.parquet(folder)
    scores = edges.groupBy("left").agg(F.avg("seed").alias("score"))
    for _ in range(ROUNDS - 1):
        values = edges.join(scores, "left").groupBy("value").agg(F.greatest(F.max("seed"), F.max("score")).alias("sure"))
        scores = edges.join(values, "value").groupBy("left").agg(F.avg("sure").alias("score"))
    return scores.where(F.col("score") >= TRUSTED).select("left")


def personal_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, node, base, added) for every row; ``node`` is a hash of the text.

    ``base`` are the spans of the fixed patterns and ``added`` those found by their context, which
    overlap no base span.  A null text counts as an empty one and has none.  Spans follow from the
    text alone, so repeated texts have equal ones.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("node", F.xxhash64("text"))
    base = F.concat(*[_located(F.col("text"), kind) for kind in KINDS[:-1]])
    order = F.array_sort(F.transform("base", lambda s: F.struct(s["start"], s["kind"], s["end"], s["value"], s["left"])))
    folder = new_run_dir(spark, "spans")
    found = rows.withColumn("base", base).withColumn("others", _located(F.col("text"), "identifier")).drop("text")
    found.withColumn("others", _apart(F.col("others"), F.col("base"))).withColumn("base", order).write.parquet(folder)
    stored = spark.read.parquet(folder)
    mentions = stored.where(F.size("others") > 0).dropDuplicates(["node"]).select("node", F.explode("others").alias("s"))
    added = (
        mentions.where("s.left <> ''").withColumn("left", F.col("s.left")).join(_trusted_contexts(stored), "left")
        .groupBy("node").agg(F.collect_list(F.struct("s.start", "s.kind", "s.end")).alias("added"))
    )
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return stored.select("doc_id", "node", plain.alias("base")).join(added, "node", "left").withColumn(
        "added", F.coalesce("added", F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    )


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_table(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data for every document."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return personal_spans(docs).select(
        "doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:-1])],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each found value replaced by its kind in brackets; other columns stay."""
    spans = personal_spans(docs).where((F.size("base") > 0) | (F.size("added") > 0)).dropDuplicates(["node"])
    node, found = own_names(docs, "_node", "_spans")
    marks = spans.select(F.col("node").alias(node), F.array_sort(F.concat("base", "added")).alias(found))
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    text = docs["text"]

    def hidden(wide: Column, reach: Column) -> Column:
        """The text with the spans hidden; ``wide`` holds four bytes a letter, so that any place is found at once."""
        between = lambda start, size: F.decode(F.substring(wide, 4 * start + 1, 4 * size), "UTF-32")

        def piece(s: Column, i: Column) -> Column:
            done = F.when(i == 0, 0).otherwise(F.get(reach, i - 1))  # all before is written or hidden
            return F.when(s["start"] >= done, F.concat(between(done, s["start"] - done), names[s["kind"]])).otherwise("")

        end = F.element_at(reach, -1)
        return F.concat(F.array_join(F.transform(found, piece), ""), between(end, F.length(wide)))

    ends = _running(F.transform(found, lambda s: s["end"]), F.greatest)
    masked = _once(F.encode(text, "UTF-32"), lambda wide: _once(ends, lambda reach: hidden(wide, reach)))
    # Texts without digits and signs of personal data need not meet the spans.
    suspect = F.coalesce(text.rlike("[0-9@]"), F.lit(False))
    own = [docs[c] for c in docs.columns]
    joined = docs.where(suspect).join(marks, F.xxhash64(text) == F.col(node), "left")
    changed = [F.when(F.col(found).isNull(), text).otherwise(masked).alias(c) if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*changed).union(docs.where(~suspect).select(*own))
