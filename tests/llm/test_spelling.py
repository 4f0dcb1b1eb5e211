import random
import re
import zlib
from collections import Counter

import numpy as np
from sparkfold.llm import spelling

SCHEMA = "doc_id long, text string, n string, word string"


def is_near(a, b):
    """Whether one inserted, deleted or replaced letter turns one word into the other."""
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else a[same:] == b[same + 1 :])


def plain_variants(rows, rate):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % rate == 0 else run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-counts[v], v) for v in counts if is_near(w, v)) for w in counts}
    form = {w: v[0][1] if v and -v[0][0] >= 5 * counts[w] else None for w, v in near.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants(spark):
    rng = random.Random(2)  # words made up for the test
    words = ["".join(rng.choice("abÀéÿ") for _ in range(rng.randrange(5, 9))) for _ in range(150)]
    words += ["chained", "chaine", "chained", "chainedo", "chainedoo", "x" * 3000, "x" * 2999]
    often = [1, 5, 6, 30, 160, 900]
    text = [w for w in words for _ in range(rng.choice(often))]
    text += ["abcdef"] * 5 + ["abcdefg"] * 26 + ["abcdefgh"] * 131 + ["abcdefghi"] * 700
    rng.shuffle(text)
    rows = [(i, " ".join(text[i::40]).replace("a", "A") + rng.choice([".", "Ā", "1", ""])) for i in range(40)]
    rows += [(None, "zzzzzz zzzzzz"), (None, "zzzzzz"), (1, None), (2, ""), (3, "zzzzzz" * 2), (3, "zzzzzz zzzzzz"), (3, "zzzzzz zzzzzz")]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(6)
    for rate in (199, 3):
        got = spelling.spelling_forms(spelling.count_words(docs, rate)).collect()
        assert set(map(tuple, got)) == plain_variants(rows, rate)
        assert len(got) == len({r.word for r in got})


def test_pairs_of_small_groups():
    rng = random.Random(3)
    for _ in range(60):
        words = sorted({bytes(rng.choice(b"abc") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(1, 60))})
        lengths = np.array([len(w) for w in words])
        group = np.cumsum([False, *(a[:2] != b[:2] for a, b in zip(words, words[1:]))]).astype(np.int64)
        letters = np.frombuffer(b"".join(words), np.uint8)
        acceptor = spelling.Acceptor(letters, np.cumsum(lengths) - lengths + 2, lengths - 2, group)
        got = {frozenset((words[i], words[j])) for i, j in zip(*spelling.near_pairs(acceptor))}
        assert got == {frozenset((a, b)) for a in words for b in words if a[:2] == b[:2] and is_near(a, b)}


def test_acceptor_is_minimal():
    words = [b"tap", b"taps", b"top", b"tops"]
    lengths = np.array([3, 4, 3, 4])
    acceptor = spelling.Acceptor(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths, np.zeros(4, np.int64))
    assert len(acceptor.final) == 5 and len(acceptor.arcs) == 5


def test_empty_table(spark):
    assert spelling.spelling_forms(spelling.count_words(spark.createDataFrame([], SCHEMA))).count() == 0
