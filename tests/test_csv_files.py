import random
import re

from carebeam.schemas import CSV_HEADER
from carebeam.sources.csv_files import read_csv, read_csv_records, read_lines, record_pieces


def test_delivered_files_keep_line_numbers_and_parse(spark, tmp_path):
    # Files made up for the test; the second ends its lines in carriage returns.
    a = tmp_path / "landing" / "a.csv"
    b = tmp_path / "landing" / "b.csv"
    a.parent.mkdir()
    a.write_text(
        CSV_HEADER + "\n"
        "Ann Lee,1985/05/20,F,July 22, 2021 10:00 AM,Dr. Who,ENT,1 Main St., Cough,N/A,Yes\n"
        "\n"
        "Bo Ray,1990-01-01,M,2021-01-01 10:00:00,Dr. Who,ENT,1 Main St., Cough,a, b,Yes,x\n",
        encoding="utf-8",
    )
    b.write_bytes((CSV_HEADER + "\r\n" + 'Cy Dee,"March 4, 1990",M,2021-02-02 09:00:00,Dr. Who,ENT,1 Main St., Cough,,No\r\n').encode("utf-8"))
    lines = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r.line for r in read_lines(spark, str(a.parent)).collect()}
    assert len(lines) == 6
    assert lines[("a.csv", 3)] == ""
    recs, bad = read_csv_records(spark, str(a.parent))
    got = {(r.source_file.rsplit("/", 1)[-1], r.line_no): r for r in recs.collect()}
    assert set(got) == {("a.csv", 2), ("b.csv", 2)}
    assert got[("a.csv", 2)].appointment_datetime == "July 22  2021 10:00 AM"
    assert got[("b.csv", 2)].patient_dob == "March 4, 1990" and got[("b.csv", 2)].follow_up == "No"
    assert [(r.line_no, r.field_count) for r in bad.collect()] == [(4, 12)]


def test_large_files_are_read_in_pieces_with_their_line_breaks(spark, tmp_path):
    rng = random.Random(2)
    field = lambda: rng.choice([None, "", " a ", 'say "hi", ok', "two\nlines", "\n\n\n", "é" * 40, "x,y", "\r", "N/A", '"'])
    rows = [[field() for _ in range(3)] for _ in range(400)]
    # One record is longer than several pieces.
    rows[50] = ["start", "line\n" * 900, "end"]
    written = lambda value: "" if value is None else '"' + value.replace('"', '""') + '"'
    lines = ["a,b,c"] + [",".join(map(written, row)) for row in rows] + ["short", '1,2,3,"4\n5"']
    folder = tmp_path / "files"
    folder.mkdir()
    for name in ("one", "two"):
        (folder / f"{name}.csv").write_bytes(("\n".join(lines) + "\n").encode())
    starts = [1 + sum(line.count("\n") + 1 for line in lines[:i]) for i in range(len(lines))]
    missing = (None, "", "N/A", "\n\n\n", "\r")
    expected = [(start, *(None if v in missing else v for v in row)) for start, row in zip(starts[1:], rows)]
    expected.append((starts[-2], "short", None, None))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (700, 5000, 10**8):
            spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
            records, surplus = read_csv(spark, str(folder), ["a", "b", "c"])
            for name in ("one", "two"):
                found = records.where(f"source_file LIKE '%{name}.csv'").drop("source_file").collect()
                assert sorted(map(tuple, found), key=lambda r: r[0]) == expected
            assert [(r.start_line, r.text, r.field_count) for r in surplus.collect()] == [(starts[-1], '1,2,3,"4\n5"', 4)] * 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_are_put_together_without_being_moved(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n1,"x\ny"\n2,z\n')
    pieces = record_pieces(spark, str(tmp_path))
    assert "hashpartitioning(source_file, range_start" not in re.sub(r"#\d+", "", pieces._jdf.queryExecution().executedPlan().toString())
    found = pieces.select("start_line", "text").orderBy("start_line").collect()
    assert [tuple(r) for r in found] == [(1, "a,b"), (2, '1,"x\ny"'), (4, "2,z")]
