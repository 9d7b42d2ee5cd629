import random

from carebeam.llm.line_dedup import drop_repeated_lines, remaining_lines


def plain_removal(rows):
    """Texts left when every run of lines is compared with those of all smaller ids."""
    left, earlier = {}, set()
    for i, text in sorted(rows):
        lines = (text or "").split("\n")
        pairs = list(zip(lines, lines[1:]))
        gone = set()
        for k, pair in enumerate(pairs):
            if "".join(pair).strip() and (pair in earlier or pair in pairs[: max(0, k - 1)]):
                gone |= {k, k + 1}
        earlier |= set(pairs)
        left[i] = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return left


def test_agrees_with_comparing_all_runs(spark):
    rng = random.Random(8)
    blocks = [[f"line {rng.randrange(10**6)}" for _ in range(rng.randint(1, 12))] for _ in range(8)]
    rows = []
    for i in range(50):
        lines = []
        for _ in range(rng.randint(0, 4)):
            lines += [f"own {i} {rng.randrange(99)}"] * rng.randint(0, 2) + rng.choice(blocks)
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n" * 50), (103, "\n" * 50), (104, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, repeated int").repartition(5)
    cleaned = drop_repeated_lines(docs, least_words=0)
    assert cleaned.columns == docs.columns
    found = {r.doc_id: r.text for r in cleaned.collect()}
    assert found == plain_removal(rows)
    # Documents 0 to 49 share most of their blocks.
    assert sum(len(found[i]) for i in range(50)) < 0.8 * sum(len(t) for i, t in rows if i < 50)
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_repeated_runs_go_whole(spark):
    rows, own = [], {}
    for i in range(60):
        run = [f"run {i} line {k}" for k in range(2 + i % 7)]
        rows.append((i, "\n".join([f"first {i}", *run, f"end {i}"])))
        own[100 + i] = f"other {i}\nlast {i}"
        rows.append((100 + i, "\n".join([f"other {i}", *run, f"last {i}"])))
    whole = "\n".join(f"copied {k}" for k in range(40))
    rows += [(200, whole), (201, whole)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()}
    assert found == dict(rows) | own | {201: ""}


def test_copies_inside_a_text_leave_the_first():
    assert remaining_lines(b"a\nb\nc\na\nb\nd", None, 0) == (b"a\nb\nc\nd", 6, 2)
    assert remaining_lines(b"a\na\na", None, 0) == (b"a\na\na", 3, 0)
    assert remaining_lines(b"a\na\na\na", None, 0) == (b"a\na", 4, 2)


def test_code_keeps_its_braces_and_paragraphs_stay_apart(spark):
    code = "if (a) {{\n  for (b) {{\n    {}();\n  }}\n}}\n"
    notice = "Copyright of this page rests with its authors.\nAll rights are reserved by them.\n"
    rows = [(i, code.format(f"first{i}") + code.format(f"second{i}") + f"\n{notice}\nText {i}") for i in range(4)]
    found = {r.doc_id: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0] == rows[0][1]
    for i in range(1, 4):
        assert found[i].count("}") == 4 and "Copyright" not in found[i] and found[i].endswith(f"\n\nText {i}")
