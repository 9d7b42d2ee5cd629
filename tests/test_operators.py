import datetime as dt

from pyspark.sql import functions as F

from carebeam.functions.keys import patient_key
from carebeam.functions.rates import rounded_percentage
from carebeam.operators.dedup import dropped_rows, first_in_share, keep_first, keep_first_stored
from carebeam.operators.numbering import dense_number, first_seen_number
from carebeam.operators.store import materialize
from carebeam.plans.bronze import single_records


def test_keep_first_treats_nulls_as_equal(spark):
    rows = [
        ("a", None, 3, "x"),
        ("a", None, 1, "y"),
        (None, None, 5, "z"),
        (None, None, 2, "w"),
        ("b", 1, 4, "v"),
    ]
    df = spark.createDataFrame(rows, "k1 string, k2 int, seq int, payload string")
    kept = {(r.k1, r.k2): r.payload for r in keep_first(df, ["k1", "k2"], ["seq"]).collect()}
    assert kept == {("a", None): "y", (None, None): "w", ("b", 1): "v"}
    again = keep_first(keep_first(df, ["k1", "k2"], ["seq"]), ["k1", "k2"], ["seq"])
    assert again.count() == 3


def test_dropped_rows_lists_losers_with_winner(spark):
    rows = [("a", 1, "f1", 2), ("a", 2, "f1", 3), ("a", 2, "f1", 3), (None, 3, "f2", 2), (None, 4, "f2", 9)]
    df = spark.createDataFrame(rows, "k string, seq int, batch_file string, line_no int")
    kept = keep_first(df, ["k"], ["seq"])
    out = {(r.batch_file, r.line_no): (r.kept_batch_file, r.kept_line_no) for r in dropped_rows(df, kept, ["k"], ["batch_file", "line_no"]).collect()}
    assert out == {("f1", 3): ("f1", 2), ("f2", 9): ("f2", 2)}


def test_dense_number_does_not_depend_on_partitioning(spark):
    rows = [(i % 7, 1000 - i, f"r{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "grp int, seq int, name string")
    ids = []
    for parts in (1, 5, 13):
        numbered = dense_number(df.repartition(parts), ["grp", "seq"], "rid")
        ids.append({r.name: r.rid for r in numbered.collect()})
    assert ids[0] == ids[1] == ids[2]
    assert sorted(ids[0].values()) == list(range(1, 501))
    by_order = sorted(rows, key=lambda r: (r[0], r[1]))
    assert [ids[0][r[2]] for r in by_order] == list(range(1, 501))


def test_dense_number_hot_leading_key(spark):
    rows = [(0 if i % 3 else i, i, f"r{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "grp int, seq int, name string")
    got = dense_number(df, ["grp", "seq"], "rid").agg(F.min("rid"), F.max("rid"), F.count_distinct("rid")).collect()[0]
    assert tuple(got) == (1, 3000, 3000)


def test_first_seen_number_orders_by_earliest(spark):
    rows = [("b", None, 5), ("a", "x", 7), ("b", None, 1), ("a", "x", 2), ("c", "y", 3)]
    df = spark.createDataFrame(rows, "name string, spec string, seq int")
    got = {(r.name, r.spec): r.id for r in first_seen_number(df, ["name", "spec"], ["seq"], "id").collect()}
    assert got == {("b", None): 1, ("a", "x"): 2, ("c", "y"): 3}


def test_patient_key_digests(spark):
    df = spark.createDataFrame(
        [("Ava Tern", dt.datetime(1990, 1, 2)), (None, None), ("John Doe", dt.datetime(1985, 5, 20)), (None, dt.datetime(2000, 1, 1)), ("Liam", None)],
        "name string, dob timestamp_ntz",
    )
    got = [r.k for r in df.select(patient_key(F.col("name"), F.col("dob")).alias("k")).collect()]
    assert got == [
        "07c22cb76310ac633fda57d59d92de73",
        "74972e1973bd4323b383a4d278447d24",
        "3ce146052ef46ba921a3c031579084f1",
        "69e7f5c9d5ac470e0573374be29ece6a",
        "538a03b8641a65b8049d21106500f495",
    ]


def test_rounded_percentage_is_exact(spark):
    df = spark.createDataFrame([(23, 160), (5, 6), (7, 9), (2, 8), (0, 0), (1, 3), (2, 3)], "a long, b long")
    got = [r.p for r in df.select(rounded_percentage(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [14.38, 83.33, 77.78, 25.0, None, 33.33, 66.67]


def test_with_previous_matches_brute_force_with_hot_group(spark):
    from carebeam.operators.sequence import next_distinct, with_previous

    rows = [("hot", (i * 7919) % 1000) for i in range(1500)] + [("a", 5), ("a", 5), ("a", 9), ("b", 1)]
    df = spark.createDataFrame(rows, "g string, t int")
    def key(x):
        return (x[0], x[1], -1 if x[2] is None else x[2])

    got = sorted(((r.g, r.t, r.prev) for r in with_previous(df, "g", "t", "prev").collect()), key=key)
    expected = []
    for g in {r[0] for r in rows}:
        ts = sorted(t for gg, t in rows if gg == g)
        expected += [(g, t, ts[i - 1] if i else None) for i, t in enumerate(ts)]
    assert got == sorted(expected, key=key)

    nxt = {(r.g, r.t): r.nt for r in next_distinct(df, "g", "t", "nt").collect()}
    for g in {r[0] for r in rows}:
        ts = sorted({t for gg, t in rows if gg == g})
        for i, t in enumerate(ts):
            assert nxt[(g, t)] == (ts[i + 1] if i + 1 < len(ts) else None)


def test_first_rows_are_the_same_however_they_are_found(spark):
    rows = [(None if i % 3 else f"k{i % 50}", None if i % 5 else i % 4, i * 7919 % 3001, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k1 string, k2 int, seq int, payload int").repartition(7)
    expected = sorted(map(str, keep_first(df, ["k1", "k2"], ["seq"]).collect()))
    assert sorted(map(str, keep_first_stored(df, ["k1", "k2"], ["seq"]).collect())) == expected


def test_rows_are_moved_before_they_are_sorted(spark, capsys):
    df = spark.createDataFrame([("a", 1, "x")], "batch_file string, line_no long, note string")
    for found in (first_in_share(df, ["batch_file"], ["line_no"]), single_records(df)):
        found.explain()
        plan = capsys.readouterr().out
        # Plans show what is done first last.
        assert plan.count("Exchange") == 1 and "Sort" in plan
        assert "Sort" not in plan[plan.index("Exchange") :]


def test_stored_tables_are_compressed_well(spark):
    stored = materialize(spark.range(5), "numbers")
    assert all(name.endswith(".zstd.parquet") for name in stored.inputFiles())
