from corpus_pipeline import STAGES, new_lines, run


def test_runs_over_small_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    mixed = run(spark, f"{data_dir}/sf0.001")
    assert set(docs.columns) <= set(mixed.columns)
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()


def test_stages_take_an_empty_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").limit(0)
    for _, stage in STAGES:
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0


def test_copies_leave_whole_and_no_empty_text_stays(spark):
    lines = [f"This is line number {k} of a text that was copied" for k in range(30)]
    near = [*lines[:15], "A line of its own", *lines[16:]]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines)), (3, "\n".join(near)), (4, "A clean text"), (5, ""), (6, None), (7, " \n\n")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_chars long")
    left = new_lines(spark, docs, "").collect()
    assert {(r.doc_id, r.text, r.n_chars) for r in left} == {(i, t, len(t)) for i, t in (rows[0], rows[3])}
