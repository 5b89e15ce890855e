"""Operators on documents against plain versions, on small tables with odd rows."""

import collections
import hashlib
import math
import re
import zlib

import numpy as np

from tessera.llm import class_model, licenses, near_duplicates, neighbours, personal_data, quality, toxicity, web_archive

SCHEMA = "doc_id long, text string, score string, node string"
BASE = " ".join(f"w{i}" for i in range(60))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], SCHEMA)


def test_near_duplicates_share_a_class_and_odd_rows_stay(spark):
    near = BASE.replace("w30 ", "other ")
    docs = documents(spark, [BASE, near, BASE, "clean text of its own with words", None, "", " ", "a b"])
    out = {r.doc_id: (r.class_id, r.links) for r in near_duplicates.duplicate_classes(docs).collect()}
    assert out == {0: (0, 1), 1: (0, 1), 2: (0, 1), 3: (3, 0), 4: (4, 1), 5: (4, 1), 6: (4, 1), 7: (7, 0)}
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 7]
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_personal_data_places_and_learned_contexts(spark):
    # All values are made up for the test; the numbers ending in 9999 fail the card check.
    cards = ["4111111111111111", "5555555555554444", "4012888888881881", "4222222222222"]
    texts = [f"so the customer number {c} came" for c in cards] * 2 + ["and customer number 77-1234-9999 too", "😀 a@b.org 1.2.3.999 +1 (555) 123-4567", None, "1" * 30000]
    rows = {r.doc_id: r for r in personal_data.personal_data_table(documents(spark, texts)).collect()}
    assert rows[0].n_card == 1 and rows[0].spans == "card:23:39"
    assert rows[8].spans == "identifier:20:32"
    assert rows[9].spans == "email:2:9,phone:20:37" and rows[10].spans == "" and rows[11].n_card == 0
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert masked[8] == "and customer number [identifier] too" and masked[9] == "😀 [email] 1.2.3.999 [phone]" and masked[10] is None


def test_contexts_that_touch_the_value_or_start_a_line(spark):
    # All values are made up for the test.
    cards = ["4111111111111111", "5555555555554444", "4012888888881881", "4222222222222"]
    forms = ['the user id="{}" is', "customer number:{} came", "Account {} is open", "see this\nMember {} here"]
    texts = [f.format(c) for f in forms for c in [*cards, "77-1234-9999"]]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert [masked[i] for i in range(4, 20, 5)] == [f.format("[identifier]") for f in forms]


def plain_spans(text):
    """The fixed kinds of personal data in a text, found one pattern after the other."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(n) <= 255 for n in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 12 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 9 <= len(d) <= 15),
    }
    found = [
        (m.start(), k, m.end(), name) for k, (name, (form, valid)) in enumerate(forms.items())
        for m in re.finditer(form, text) if valid(m[0], re.sub("[^0-9]", "", m[0]))
    ]
    return [(start, end, name) for start, _, end, name in sorted(found)]


def plain_mask(text):
    out, done = [], 0
    for start, end, name in plain_spans(text):
        if start >= done:
            out += [text[done:start], f"[{name}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def test_spans_and_masks_equal_a_plain_version(spark):
    # All values are made up for the test.
    rng = np.random.default_rng(8)
    parts = ["a@b.org", "x.y@c-d.co.uk", "10.0.0.1", "1.2.3.999", "4111111111111111", "4012 8888 8888 1881", "+1 (555) 123-4567", "+", "@", ".", "-", " ", "\n", "7", "é😀", "word"]
    texts = ["".join(rng.choice(parts, rng.integers(1, 30))) for _ in range(1500)] + [" ".join(rng.choice(parts, 20_000))]
    docs = documents(spark, texts)
    wanted = [hashlib.sha256(",".join(f"{name}:{a}:{b}" for a, b, name in plain_spans(t)).encode()).hexdigest() for t in texts]
    assert {r.doc_id: r.base_sha256 for r in personal_data.personal_data_table(docs).collect()} == dict(enumerate(wanted))
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert all(masked[i] == plain_mask(t) for i, t in enumerate(texts) if "[identifier]" not in masked[i])
    assert sum("[identifier]" not in m for m in masked.values()) > 1000


def test_insults_are_learned_from_labels(spark):
    # Labelled texts are made up for the test.
    words = ["table", "river", "house", "green", "cloud", "paper"]
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(words, 12)) + (" you blorfnik" if i % 3 == 0 else "") for i in range(240)]
    docs = documents(spark, texts + [None, "such a blorfniks", "b l o r f n i k"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(None, 1)], "doc_id long, toxic int")
    out = {r.doc_id: r.predicted for r in toxicity.toxicity_table(docs, labels).collect()}
    assert [out[i] for i in range(240)] == [int(i % 3 == 0) for i in range(240)]
    assert (out[240], out[241], out[242]) == (0, 1, 1)
    assert toxicity.toxicity_table(docs.limit(0), labels).count() == 0


def test_word_parts_that_tell_only_when_repeated(spark):
    # Labelled texts are made up for the test: all texts use the word part once, toxic ones repeat it.
    rng = np.random.default_rng(5)
    texts = [" ".join([*rng.choice(["table", "river", "house", "green"], 12), *["blorfnik"] * (4 if i % 3 == 0 else i % 2)]) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)], "doc_id long, toxic int")
    out = {r.doc_id: r.predicted for r in toxicity.toxicity_table(documents(spark, texts), labels).collect()}
    assert [out[i] for i in range(240)] == [int(i % 3 == 0) for i in range(240)]


def test_coordinates_give_back_the_kernel_among_landmarks():
    stems = ["blorf", "blarfn", "snigg", "trupel"]
    machine = toxicity._machine(stems)
    flat, bounds = toxicity.letters_of(stems)
    held = [{} for _ in stems]
    for at, triple, weight in toxicity.triples(flat):
        for word, t in zip(np.searchsorted(bounds, at, side="right") - 1, triple):
            held[word][t] = held[word].get(t, 0) + weight
    dot = lambda a, b: sum(w * b.get(t, 0) for t, w in a.items())
    length = np.array([math.sqrt(dot(h, h)) for h in held])
    kernel = np.array([[dot(a, b) for b in held] for a in held]) / np.outer(length, length)
    for matrix, power in zip(machine.maps, toxicity.POWERS):
        root = matrix * (length[:, None] / length[None, :]) ** power
        assert np.allclose(np.linalg.inv(root @ root), kernel**power)


def test_every_unlike_insult_is_learned(spark):
    # Labelled texts and the 90 insults in them are made up for the test.
    rng = np.random.default_rng(6)
    insults = ["".join(rng.choice(list("bcdfghjklmnpqrstvwxz"), 7)) for _ in range(90)]
    plain = [" ".join(rng.choice(["table", "river", "house", "green"], 8)) for _ in range(9000)]
    texts = [f"{t} {insults[i // 2 % 90]}" if i % 2 else t for i, t in enumerate(plain)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(9000)], "doc_id long, toxic int")
    out = toxicity.toxicity_table(documents(spark, texts), labels).toPandas()
    assert (out.predicted == out.doc_id % 2).all()


def test_quality_counts_and_monotonic_trees(spark):
    junk = "spam### " * 60
    docs = documents(spark, [BASE, junk, None, "", "a\na\nb"])
    labels = spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    out = {r.doc_id: r for r in quality.quality_verdicts(docs, labels).collect()}
    assert (out[1].n_words, out[1].n_symbols, out[1].n_repeat_words, out[1].base_failed) == (60, 180, 60, True)
    assert (out[4].n_dup_lines, out[2].n_words, out[2].kept) == (1, 0, False)
    from tessera.llm.boosted_trees import fit_trees

    rng = np.random.default_rng(1)
    x = rng.random((800, 2))
    y = (x[:, 0] + 0.5 * np.sin(9 * x[:, 0]) + 0.3 * rng.random(800) > 0.8).astype(float)
    trees = fit_trees(x, y, np.array([1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.4)], axis=1)
    assert (np.diff(trees.log_odds(line)) >= -1e-12).all() and ((trees.probability(x) > 0.5) == y).mean() > 0.85


def test_language_model_counts_and_held_out_gain(spark):
    rng = np.random.default_rng(3)
    pairs = {w: [f"{w}{k}" for k in range(8)] for w in "xyz"}
    texts = [" ".join(rng.choice(pairs[w]) for w in "xyz" * 10) for _ in range(300)]
    out = class_model.language_model_table(documents(spark, texts + [None])).toPandas()
    held = out[out.held_out]
    assert held.score.sum() > held.base_score.sum() and (out.n_tokens == [31 if i < 300 else 1 for i in out.doc_id]).all()


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a.test/", "<p>é</p>", "x"), (5, None, "<p>é</p>", "x"), (7, "http://b.test/ \n", None, "x"), (9, "u", "WARC/1.1\r\n\r\n", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    out = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.archive_table(table).collect()}
    assert out == {1: (9, "revisit", 5), 5: (9, "response", None), 7: (0, "response", None), 9: (12, "response", None)}
    assert web_archive.archive_table(table.limit(0)).count() == 0


def test_forest_finds_the_nearest_and_skips_unusable_vectors(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(400, 16)).astype("float32")
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(400, None), (420, [0.0] * 16), (440, [float("nan")] * 16), (460, [1.0])]
    out = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").toPandas()
    wide = points.astype(float)
    found = 0
    for q in range(0, 400, 20):
        score = wide @ wide[q]
        score[q] = -np.inf
        found += len(set(np.argsort(-score)[:20]) & set(out[out.query_id == q].vec_id))
    assert found / 400 >= 0.9 and set(out.query_id) == set(range(0, 400, 20))


def test_forest_takes_the_longest_prefixes_that_hold_enough(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = np.vstack([rng.normal(size=(150, 8)), np.repeat(rng.normal(size=(1, 8)), 50, axis=0)])
    forest = neighbours.Forest(vectors, trees=4)
    queries = vectors[::20]
    hashes = [forest._hash(np.hstack([queries, np.zeros((len(queries), 1))]), p) for p in forest.planes]
    searches = []
    search = np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *a, **b: searches.append(1) or search(*a, **b))
    for wanted in (1, 30, 260, 10_000):
        searches.clear()
        found = list(forest.candidates(queries, wanted))
        assert len(searches) <= 2 * 4 * 8
        for q, positions in enumerate(found):
            for depth in range(neighbours.BITS, -1, -1):
                shift = np.uint64(neighbours.BITS - depth)
                same = [order[own >> shift == h[q] >> shift] for own, order, h in zip(forest.sorted, forest.order, hashes)]
                if sum(map(len, same)) >= wanted:
                    break
            assert positions.tolist() == sorted(set(np.concatenate(same).tolist()))
    for few in (np.arange(5), np.arange(199), np.zeros(0, dtype=int)):
        assert np.allclose(forest.scores(few, queries[0]), vectors[few] @ queries[0])


def test_vectors_are_cleaned_once_and_repeats_keep_their_order(spark):
    # Rows that come twice, an id with two vectors, more equal vectors than are wanted, and no id.
    rows = [(i, [1.0, 0.0]) for i in range(9)] * 2 + [(20, [0.5, 0.0]), (20, [0.0, 1.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    out = neighbours.nearest(table, "vec_id in (0, 8)", k=3)
    assert sorted(map(tuple, out.collect())) == [
        (q, rank, i, 1.0) for q, near in ((0, (1, 2, 3)), (8, (0, 1, 2))) for rank, i in enumerate(near, 1)
    ]
    assert "exists(" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert neighbours.nearest(table.limit(0), "vec_id = 0").collect() == []


def test_license_notices_are_found_where_they_stand(spark):
    text = "Some words here.\nlicensed UNDER the Apache License,  Version 2.0! And more."
    rows = licenses.license_table(documents(spark, [text, None, "the license of the version"])).collect()
    assert [(r.doc_id, r.license, re.sub(r"\s+", " ", text[r.start : r.end])) for r in rows] == [(0, "Apache-2.0", "licensed UNDER the Apache License, Version 2.0!")]


def test_wrapped_license_notices_are_found_whole(spark):
    for name, notice in [t for t in licenses.TEMPLATES if "\n" in t[1]]:
        for sign in ("", "# "):
            wrapped = notice.replace("\n", "\n" + sign)
            text = f"Some words of a longer text.\nThey go on here.\n\n{sign}{wrapped}\n\nMore words follow after it."
            rows = licenses.license_table(documents(spark, [text])).collect()
            assert [(r.license, text[r.start : r.end], r.similarity) for r in rows] == [(name, wrapped, 1.0)]


def test_columns_with_the_names_of_working_columns_stay(spark, monkeypatch):
    # All values are made up for the test.
    names = ["_node", "_again", "_id", "_spans", "Node", "base", "left", "values", "_NODE_"]
    rows = [(i, text, *["own"] * len(names)) for i, text in enumerate([BASE, BASE.replace("w9 ", "x "), "mail a@b.org", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names))
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns and "mail [email]" in [r.text for r in masked.collect()]
    for bits in (near_duplicates.FILTER_BITS, 1):  # a table too small for the texts leaves the work to a join
        monkeypatch.setattr(near_duplicates, "FILTER_BITS", bits)
        kept = near_duplicates.drop_near_duplicates(docs.union(docs))
        assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]


def test_language_model_counts_equal_a_plain_version(spark):
    texts = ["The cat sat", "the dog SAT  down\n", None, "", "a cat, a dog"] + [f"the {w} sat" for w in "abcdefgh"] * 3
    docs = documents(spark, texts)
    plain = [[*(t or "").lower().split(), ""] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    seen = collections.Counter(w for words, out in zip(plain, held) if not out for w in words)
    floor = sum(seen.values()) + 0.1 * (len(seen) + 1)
    rows = {r.doc_id: r for r in class_model.language_model_table(docs).collect()}
    for i, words in enumerate(plain):
        base = sum(math.log10((seen[w] + 0.1) / floor) for w in words)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(seen[w] > 0 for w in words), sum(seen.values()))
        assert math.isclose(r.base_score, base, rel_tol=1e-9)


def test_words_join_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 4)
    monkeypatch.setattr(class_model, "CLASSES", 2)
    rng = np.random.default_rng(4)
    nouns, verbs = ([f"{k}{i}" for i in range(8)] for k in "nv")
    draw = lambda words: str(rng.choice(words, p=[0.3, 0.3, *[0.4 / 6] * 6]))
    texts = [" ".join(draw(words) for _ in range(6) for words in (nouns, verbs)) for _ in range(60)]
    docs = documents(spark, texts)
    model = class_model.train_class_model(docs, class_model.word_counts(docs))
    kind = dict(zip(model.words.to_pylist(), model.of_word.tolist()))
    assert len({kind[n] for n in nouns}) == len({kind[v] for v in verbs}) == 1 and kind["n0"] != kind["v0"]


def test_frequent_words_stop_at_a_whole_frequency(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 1), ("", 9)], "word string, n long")
    assert [class_model.frequent_words(counts, most)[0].to_pylist() for most in (0, 2, 3, 9)] == [[], ["a"], ["a", "b", "c"], ["a", "b", "c", "d"]]
