from collections import defaultdict

from pyspark.sql import functions as F

from sparkfold.llm import mixing

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes, weights, total):
    """Share by weight again and again until no source is above twice its size."""
    target, open_ = {}, dict(enumerate(sizes))
    while open_:
        left = total - sum(target.values())
        level = left / sum(weights[i % 3] for i in open_)
        full = [i for i, s in open_.items() if level * weights[i % 3] > 2 * s]
        if not full:
            return {**target, **{i: level * weights[i % 3] for i in open_}}
        target.update({i: 2.0 * open_.pop(i) for i in full})
    return target


def test_sources_meet_their_targets(spark):
    # Made-up sources of very different sizes, one of them null, one without words.
    rows, n = [], 0
    for source, count, words in (("a", 2500, 9), ("b", 40, 300), ("￿", 60, 30), ("\U0001f600", 5, 2), ("e", 3, 0), (None, 50, 20)):
        for i in range(count):
            rows.append((n, None if words == 0 and i else "w\t" * (words * (1 + i % 7)), source, "clash"))
            n += 1
    rows.append((n, "long " * 4000, "a", "clash"))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.balance(docs.repartition(5)).collect()
    assert len(got) == len(rows)
    source_of = {d: s for d, _, s, _ in rows}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        assert r.size == len((rows[r.doc_id][1] or "").split())
        assert 0 <= r.copies <= 2
        size[source_of[r.doc_id]] += r.size
        taken[source_of[r.doc_id]] += r.size * r.copies
        target[source_of[r.doc_id]] = r.target
    order = sorted(size, key=lambda s: (s is None, s))
    want = shared_out([size[s] for s in order], (5, 2, 1), 1.5 * sum(size.values()))
    for i, source in enumerate(order):
        assert abs(target[source] - want[i]) < 1e-6 * max(1, want[i])
        assert abs(taken[source] - want[i]) <= 0.02 * want[i] + 20, (source, taken[source], want[i])
    again = mixing.balance(docs.repartition(3)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = mixed.agg(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert words == sum(taken.values())


def test_repeated_and_missing_ids_take_their_own_copies(spark):
    # Made-up documents: equal rows, rows that share an id, and rows without one.
    rows = [(1, "same " * 20, "a", "x")] * 5 + [(2, f"w{i} " * (5 + i), "a", "x") for i in range(20)]
    rows += [(None, f"n{i} " * (5 + i), "b", None) for i in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    taken = mixing.balance(docs).agg(F.sum(F.col("copies") * F.col("size"))).first()[0]
    mixed = mixing.mix(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == taken
    assert {r.doc_id for r in mixed} == {1, 2, None}
    for text in {r.text for r in mixed}:
        assert sum(r.text == text for r in mixed) <= 2 * sum(row[1] == text for row in rows)


def test_empty_table(spark):
    assert mixing.balance(spark.createDataFrame([], SCHEMA)).count() == 0
