"""Cell-store jobs against small hand-made stores and a sequential brute-force replay."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import cells as C

CELL_DDL = "row_key string, family string, qualifier string, ts long, value string"
OPS_DDL = "op_id long, op string, row_key string, family string, qualifier string, ts long, value string, amount long"


def current(versions):
    """Brute force: the (ts, value) of the newest version, largest value in byte order on ties."""
    return max(versions, key=lambda tv: (tv[0], tv[1].encode("utf-8")))


def replay(store, ops):
    """Apply ops one by one in op_id order, exactly as a sequential store would."""
    cells = {}
    for r, f, q, ts, v in store:
        cells.setdefault((r, f, q), set()).add((ts, v))
    for op_id, op, r, f, q, ts, v, amount in sorted(ops, key=lambda o: o[0]):
        if op == "delete_row" and r is not None:
            for key in [k for k in cells if k[0] == r]:
                del cells[key]
        elif op == "delete_column" and r is not None and f is not None:
            for key in [k for k in cells if k[0] == r and k[1] == f and (q is None or k[2] == q)]:
                del cells[key]
        elif op == "put" and None not in (r, f, q, ts, v):
            vs = cells.setdefault((r, f, q), set())
            vs -= {tv for tv in vs if tv[0] == ts}
            vs.add((ts, v))
        elif op == "increment" and None not in (r, q, ts, amount):
            vs = cells.setdefault((r, "C", q), set())
            base = 0
            if vs:
                cur = current(vs)[1]
                try:
                    if cur.lstrip("+-").isdigit() and cur.strip() == cur:
                        base = int(cur)
                except ValueError:
                    base = 0
            vs -= {tv for tv in vs if tv[0] == ts}
            vs.add((ts, str(base + amount)))
    return sorted((k[0], k[1], k[2], ts, v) for k, vs in cells.items() for ts, v in vs)


def random_batch(seed):
    rnd = random.Random(seed)
    rows, quals = ["r1", "r2", "r3", "r4"], ["a", "b", "hits"]
    store = []
    for _ in range(30):
        fam = rnd.choice(["D", "C"])
        val = rnd.choice(["1", "5", "x", "", "10"])
        store.append((rnd.choice(rows), fam, rnd.choice(quals), rnd.randint(1, 6), val))
    store += store[:3]
    ops = []
    for op_id in range(1, 40):
        kind = rnd.choice(["put", "put", "increment", "increment", "delete_row", "delete_column", "get"])
        r = rnd.choice(rows + ["r9"])
        f = rnd.choice(["D", "C"])
        q = rnd.choice(quals + [None]) if kind == "delete_column" else rnd.choice(quals)
        ts = rnd.randint(1, 8)
        ops.append((op_id * 3, kind, r, "C" if kind == "increment" else f, q, ts,
                    rnd.choice(["2", "z", "7"]) if kind == "put" else None,
                    rnd.randint(-5, 5) if kind == "increment" else None))
    return store, ops


@pytest.mark.parametrize("seed", range(6))
def test_apply_batch_matches_sequential_replay(spark, seed):
    store, ops = random_batch(seed)
    got = C.apply_batch(spark.createDataFrame(store, CELL_DDL), spark.createDataFrame(ops, OPS_DDL))
    assert sorted(tuple(r) for r in got.collect()) == replay(store, ops)


def test_apply_batch_on_odd_tables(spark, odd):
    store = [tuple(r.values()) for r in pq.read_table(os.path.join(odd, "cell_store.parquet")).to_pylist()]
    ops_rows = pq.read_table(os.path.join(odd, "cell_ops.parquet")).to_pylist()
    ops = [(o["op_id"], o["op"], o["row_key"], o["family"], o["qualifier"], o["ts"], o["value"], o["amount"]) for o in ops_rows]
    got = C.apply_batch(spark.read.parquet(os.path.join(odd, "cell_store.parquet")),
                        spark.read.parquet(os.path.join(odd, "cell_ops.parquet")))
    assert sorted(tuple(r) for r in got.collect()) == replay(store, ops)


def test_merge_put_wins_ties_and_largest_op_id(spark):
    store = spark.createDataFrame([("r", "D", "a", 5, "old"), ("r", "D", "a", 5, "older"), ("r", "D", "a", 4, "keep")], CELL_DDL)
    puts = spark.createDataFrame([(1, "r", "D", "a", 5, "p1"), (2, "r", "D", "a", 5, "p2"), (3, "r", "D", "b", 1, "n")],
                                 "op_id long, row_key string, family string, qualifier string, ts long, value string")
    got = sorted(tuple(r) for r in C.merge_puts(store, puts).collect())
    assert got == [("r", "D", "a", 4, "keep"), ("r", "D", "a", 5, "p2"), ("r", "D", "b", 1, "n")]


def test_old_version_never_decides_filters(spark):
    store = spark.createDataFrame(
        [("r1", "D", "s", 1, "200"), ("r1", "D", "s", 2, "404"), ("r1", "D", "x", 1, "a"),
         ("r2", "D", "s", 5, "200"), ("r3", "D", "x", 1, "b"),
         ("r4", "D", "s", 3, "100"), ("r4", "D", "s", 3, "30")], CELL_DDL)
    keys = lambda df: sorted({r.row_key for r in df.collect()})
    assert keys(C.rows_where_equal(store, "D", "s", "200")) == ["r2", "r3"]
    assert keys(C.rows_where_equal(store, "D", "s", "200", keep_missing=False)) == ["r2"]
    assert keys(C.rows_where_between(store, [("D", "s", "10", "20")])) == ["r3"]
    assert keys(C.rows_where_between(store, [("D", "s", "150", "300")], numeric=True)) == ["r2", "r3"]
    cur = {(r.row_key, r.qualifier): r.value for r in C.current_cells(store).collect()}
    assert cur[("r4", "s")] == "30"


def test_page_rows_global_limit(spark):
    store = spark.createDataFrame([(f"k{i:02d}", "D", "q", 1, str(i)) for i in range(30)] * 2, CELL_DDL).repartition(7)
    got = C.page_rows(store, "k05", 4).collect()
    assert sorted((r.row_key, r.page_pos) for r in got) == [("k05", 1), ("k06", 2), ("k07", 3), ("k08", 4)]


def test_sorted_export_ranges_are_disjoint_and_sorted(spark, scratch):
    rows = [(f"{i % 17:02x}-{i}", "D", f"q{i % 3}", i % 5, "v") for i in range(400)]
    out = f"{scratch}/export"
    C.sorted_export(spark.createDataFrame(rows + rows[:20], CELL_DDL), 4).write.parquet(out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    ranges = []
    total = 0
    for f in files:
        t = pq.read_table(os.path.join(out, f)).to_pylist()
        if not t:
            continue
        keys = [(r["row_key"], r["family"], r["qualifier"], -r["ts"]) for r in t]
        assert keys == sorted(keys)
        ranges.append((t[0]["row_key"], t[-1]["row_key"]))
        total += len(t)
    assert total == len(set(rows))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_counters_running_and_total(spark):
    ops = spark.createDataFrame(
        [(1, "increment", "r", "C", "hits", 20, None, 5), (2, "increment", "r", "C", "hits", 10, None, -3),
         (3, "increment", "r", "C", "hits", 20, None, 1), (4, "put", "r", "D", "a", 1, "x", None)], OPS_DDL)
    got = {r.op_id: (r.running, r.total) for r in C.counter_running_totals(ops).collect()}
    assert got == {2: (-3, 3), 1: (2, 3), 3: (3, 3)}


def test_delete_columns_family_and_column(spark):
    store = spark.createDataFrame([("r", "D", "a", 1, "x"), ("r", "D", "b", 1, "y"), ("r", "M", "a", 1, "z"),
                                   ("s", "D", "a", 1, "w")], CELL_DDL)
    dels = spark.createDataFrame([("r", "D", None), ("s", "D", "b")], "row_key string, family string, qualifier string")
    got = sorted(tuple(r) for r in C.delete_columns(store, dels).collect())
    assert got == [("r", "M", "a", 1, "z"), ("s", "D", "a", 1, "w")]


def test_nest_cells_maps(spark):
    store = spark.createDataFrame([("r", "D", "a", 1, "x"), ("r", "D", "a", 2, ""), ("r", "M", "src", 1, "f")], CELL_DDL)
    r = C.nest_cells(store).first()
    assert r.families == {"D": {"a": ""}, "M": {"src": "f"}}
    assert C.nest_cells(store.where(F.lit(False))).count() == 0


def test_keys_only_scan(spark):
    store = spark.createDataFrame([("r1", "D", "a", 1, "x"), ("r1", "D", "b", 1, "y"), ("r2", "M", "a", 1, "z")], CELL_DDL)
    assert sorted(r.row_key for r in C.row_keys(store).collect()) == ["r1", "r2"]
    assert sorted(r.row_key for r in C.row_keys(store, [("M", "a")]).collect()) == ["r2"]
    scoped = C.current_cells(store, [("D", "b")]).collect()
    assert [(r.row_key, r.qualifier) for r in scoped] == [("r1", "b")]


def test_drop_families_in_every_row(spark):
    rows = [("r1", "A", "q", 1, "x"), ("r1", "B", "q", 1, "y"), ("r2", "A", "p", 2, "z"), ("r2", "C", "p", 2, None), ("r2", "C", "p", 2, None)]
    stored = spark.createDataFrame(rows, "row_key string, family string, qualifier string, ts long, value string")
    got = sorted(tuple(r)[:2] for r in C.drop_families(stored, ["A"]).collect())
    assert got == [("r1", "B"), ("r2", "C")]


def test_changes_turn_the_old_current_cells_into_the_new_ones(spark):
    rng = random.Random(3)
    cell = lambda: (f"r{rng.randrange(6)}", rng.choice("CD"), f"q{rng.randrange(3)}")
    store = spark.createDataFrame([(*cell(), rng.randrange(5), str(rng.randrange(9))) for _ in range(60)], CELL_DDL)
    made = []
    for i in range(40):
        op, (row, family, qualifier) = rng.choice(["put", "put", "get", "increment", "delete_row", "delete_column"]), cell()
        value, amount = str(rng.randrange(9)) if op == "put" else None, 1 if op == "increment" else None
        made.append((i, op, f"new{i}" if i % 9 == 0 else row, family, qualifier, rng.randrange(8), value, amount))
    ops = spark.createDataFrame(made, OPS_DDL)
    cells = lambda df: {tuple(r)[:3]: tuple(r)[3:] for r in C.current_cells(df).collect()}
    before, after = cells(store), cells(C.apply_batch(store, ops))
    changes = C.batch_changes(store, ops).collect()
    for row_key, family, qualifier, change, old_ts, old_value, new_ts, new_value in changes:
        key = (row_key, family, qualifier)
        assert before.get(key, (None, None)) == (old_ts, old_value) != (new_ts, new_value)
        assert change == ("insert" if key not in before else "delete" if key not in after else "update")
        before.pop(key, None)
        if change != "delete":
            before[key] = (new_ts, new_value)
    assert before == after and {r.change for r in changes} == {"insert", "delete", "update"}
    assert C.batch_changes(store, ops.where("op = 'get'")).count() == 0
