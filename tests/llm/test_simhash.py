import random

import numpy as np
import xxhash

from sparkfold.llm import components, simhash

SCHEMA = "doc_id long, text string, fp string"


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = low.replace("\x0b", " ").replace("\x0c", " ").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(fps):
    """Smallest id reachable over pairs with at most four differing bits."""
    label = {d: d for d in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 4 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_documents(spark):
    rng = random.Random(5)  # texts made up for the test
    base = [f"Wort{rng.randrange(500)}é" for _ in range(400)]
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "One", "x"), (5, "a b c d", "x"), (6, "a b c d e", "x")]
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(400)] = f"neu{rng.randrange(9)}"
        rows.append((10 + i, " ".join(copy), "x"))
    rows += [(100 + i, " ".join(f"w{rng.randrange(99)}" for _ in range(30)), None) for i in range(30)]
    rows.append((200, " ".join(base) * 60, "x"))
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    fps = {d: plain_fingerprint(t) for d, t, _ in rows}
    assert {d: r.fp % 2**64 for d, r in got.items()} == fps
    assert {d: r.component_id for d, r in got.items()} == plain_components(fps)


def test_one_row_of_each_group_stays(spark):
    # Texts made up for the test; ids repeat or are missing.
    a, b, c, d = (" ".join(f"{w}{i}" for i in range(50)) for w in "abcd")
    rows = [(1, a, "x"), (1, a, "x"), (1, a, None), (2, a, "x"), (None, a, "x")]
    rows += [(1, b, "x"), (None, c, "x"), (None, c, "x"), (None, d, "x"), (7, d, "x")]
    got = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got.columns == spark.createDataFrame([], SCHEMA).columns
    assert sorted((r.text, r.doc_id) for r in got.collect()) == [(a, 1), (b, 1), (c, None), (d, 7)]


def test_every_near_pair_shares_a_key():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 2**64, 20_000, np.uint64)
    b = a.copy()
    for _ in range(4):
        b ^= np.uint64(1) << rng.integers(0, 64, len(b)).astype(np.uint64)
    keys = [set(zip(*map(np.ndarray.tolist, simhash.match_keys(x)))) for x in (a, b)]
    assert len({row for row, _ in keys[0] & keys[1]}) == len(a)


def test_groups_are_linked_as_forests():
    fps = np.array([0b1 << i for i in range(40)] + [0], np.uint64)
    links = simhash._links(np.zeros(41, np.int64), fps, 4)
    assert len(links) == 40


def test_components(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, 2000), (3000, 2000), (5, 5), (1000, 2000)]
    got = dict(map(tuple, components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(301)}, 1000: 1000, 2000: 1000, 3000: 1000}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
