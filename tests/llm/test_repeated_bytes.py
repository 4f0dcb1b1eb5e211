import random

import numpy as np
import pytest

from sparkfold.llm import repeated_bytes

SCHEMA = "doc_id long, text string, at string"


def expected(rows):
    """Look up every 100-byte string among all earlier ones."""
    seen, out = set(), {}
    for doc, text, _ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i : i + 100]
            if window in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_rows():
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdé fgh") for _ in range(n))
    passages = [text(n) for n in (60, 90, 99, 100, 101, 130, 400, 3000)]
    rows = [(1, None, "x"), (2, "", "x"), (3, "short", "x"), (4, "a" * 1000, "x"), (5, "ab" * 500, None), (6, "a" * 150, "x")]
    for i in range(250):
        parts = [rng.choice(passages) if rng.random() < 0.5 else text(rng.randrange(200)) for _ in range(rng.randrange(6))]
        rows.append((10 + i, "".join(parts), "x"))
    near = list(passages[-1])
    for i in range(60):
        near[rng.randrange(3000)] = "#"
        rows.append((500 + i, "".join(near), "x"))
    return rows


@pytest.mark.parametrize("hot_runs", [repeated_bytes.HOT_RUNS, 5])
def test_removed_bytes_equal_a_plain_search(spark, hot_runs):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs, hot_runs).collect()}
    assert len(got) == len(rows)
    for doc, want in expected(rows).items():
        row = got[doc]
        assert (row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept)) == want, doc


def test_rows_with_repeated_or_missing_ids(spark):
    rng = random.Random(6)  # texts made up for the test
    a, b, c, d = ("".join(rng.choice("abcde fgh") for _ in range(400)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, b + c), (4, c[:150] + d), (4, c[:150] + d), (4, c[:150] + d), (None, d), (None, None), (5, "short"), (5, "short")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string").repartition(4)
    for hot_runs in (repeated_bytes.HOT_RUNS, 0):
        got = repeated_bytes.remove_repeated_bytes(docs, hot_runs).collect()
        want = [(1, a), (2, ""), (2, b), (3, c), *[(4, "")] * 3, (-1, d), (-1, ""), (5, "short"), (5, "short")]
        assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept).decode()) for r in got) == sorted(want)


def test_groups_of_equal_windows():
    rng = np.random.default_rng(2)
    data = np.tile(rng.integers(0, 3, 150), 3)
    data[200] = 9
    order, group = repeated_bytes.equal_windows(data.astype(np.int64))
    window = lambda i: bytes(np.r_[data, data][i : i + 100].tolist())
    groups = {}
    for i, g in zip(order.tolist(), group.tolist()):
        groups.setdefault(g, set()).add(window(i))
    assert all(len(w) == 1 for w in groups.values())
    assert len(groups) == len({window(i) for i in range(len(data))})


def test_empty_table(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).count() == 0
