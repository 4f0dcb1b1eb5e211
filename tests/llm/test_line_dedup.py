from sparkfold.llm import line_dedup

SCHEMA = "doc_id long, text string, at string"


def expected(rows):
    """The same rule, line by line."""
    first, out = {}, {}
    split = {d: (t or "").split("\n") for d, t, _ in rows}
    for d in sorted(split):
        places = [i for i, line in enumerate(split[d]) if line.strip()]
        gone = set()
        for k in range(len(places) - 2):
            window = places[k : k + 3]
            key = tuple(split[d][i] for i in window)
            if first.setdefault(key, (d, k)) != (d, k):
                gone.update(window)
        out[d] = ("\n".join(x for i, x in enumerate(split[d]) if i not in gone), len(places), len(gone))
    return out


def test_later_passages_go(spark):
    # Lines made up for the test.
    rows = [
        (1, "a\nb\nc\nd", "x"),
        (2, "z\na\n\nb\nc\nd\ny", None),
        (3, "a\nb\nq", "x"),
        (4, None, "x"),
        (5, "", "x"),
        (6, "r\n" * 7, "x"),
        (7, "a\nb\nc", "x"),
        (8, " \n\t\n \n", "x"),
        (9, "\n".join(f"line {i % 9000}" for i in range(20_000)), "x"),
        *((100 + i, "hot\nhotter\nhottest\nown %d" % i, "x") for i in range(300)),
    ]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(7))
    assert got.columns == ["doc_id", "text", "at", "n_lines", "n_removed"]
    got = {r.doc_id: r for r in got.collect()}
    want = expected(rows)
    assert len(got) == len(rows)
    for d, (text, n_lines, n_removed) in want.items():
        assert (got[d].text or "", got[d].n_lines, got[d].n_removed) == (text, n_lines, n_removed), d
    assert got[4].text is None


def test_copies_of_short_texts_go(spark):
    # Lines made up for the test.
    texts = ["one", "one", "one\ntwo", "\none\n \ntwo", "two\none", "one\ntwo\nthree", "two", "one\n", "x\none\ntwo"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    gone = {1: (1, 1, ""), 3: (2, 2, "\n "), 7: (1, 1, "")}
    want = {i: gone.get(i, (len(t.split()), 0, t)) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in got} == want


def test_rows_with_repeated_or_missing_ids(spark):
    # Lines made up for the test; the extra columns bear names used inside the job.
    first, other = "a\nb\nc\nd", "k\nl\nm\nn"
    rows = [(1, first), (2, first), (2, other), (3, other), (4, "p\nq\nr"), (4, "p\nq\nr"), (None, "p\nq\nr"), (None, "s\nt\nu"), (None, None), (5, None), (5, None)]
    docs = spark.createDataFrame([(*r, i, "x") for i, r in enumerate(rows)], "doc_id long, text string, covered long, `row` string")
    got = line_dedup.drop_repeated_lines(docs.repartition(4))
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    got = {r.covered: (r.doc_id, r.text, r.n_removed) for r in got.collect()}
    gone = {1: 4, 3: 4, 4: 3, 5: 3}
    assert got == {i: (d, "" if i in gone else t, gone.get(i, 0)) for i, (d, t) in enumerate(rows)}
    twice = docs.where("covered = 4").unionAll(docs.where("covered = 4")).unionAll(docs.where("covered = 5"))
    assert sorted(r.n_removed for r in line_dedup.drop_repeated_lines(twice).collect()) == [0, 3, 3]


def test_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
