import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkfold.llm import packing

SCHEMA = "doc_id long, text string, piece string, row string"


def plain_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_documents(spark):
    rng = random.Random(3)  # texts made up for the test
    words = ["The", "don't", "naïve", "Straße", "1984", "ÀÉ", "x²½", "<|endoftext|>", "…", "\x1f", "日本", "á", "!?'s", "\n"]
    rows = [(1, None), (2, ""), (3, "same"), (3, "same"), (None, "no id"), (3, "other"), (4, "word " * 5000)]
    rows += [(10 + i, " ".join(rng.choice(words) for _ in range(rng.randrange(1500)))) for i in range(60)]
    docs = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(5)
    pieces = packing.encode_pieces(docs, packing.default_tokenizer())
    got = packing.pack(pieces).collect()
    expected = Counter()
    for doc_id, text in rows:
        ids = plain_ids(text)
        for piece, at in enumerate(range(0, len(ids), 2048)):
            expected[doc_id, piece, at, np.array(ids[at : at + 2048], "<u4").tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got) == expected
    assert_packed([(r.sequence_id, r.offset, r.length) for r in got], 2048)


def assert_packed(places, capacity):
    """Sequences hold their pieces without gaps or overlaps."""
    by_sequence = defaultdict(list)
    for sequence, offset, length in places:
        by_sequence[sequence].append((offset, length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def plain_best_fit(lengths, capacity):
    """Sequences that best fit needs, longest pieces first."""
    free = []
    for length in sorted(lengths, reverse=True):
        room = min((f for f in free if f >= length), default=capacity)
        if room in free:
            free.remove(room)
        free.append(room - length)
    return len(free)


@pytest.mark.parametrize("low, high", [(1, 101), (34, 101), (20, 45), (100, 101)])
def test_plans_need_no_more_sequences_than_best_fit(low, high):
    rng = random.Random(4)
    counts = Counter(rng.randrange(low, high) for _ in range(2000))
    plan = packing.plan_sequences(counts, 100, groups=20).tolist()
    got = []
    for length, n in counts.items():
        rows = [p for p in plan if p[0] == length]
        for nth in range(n):
            _, first, copies, offset, sequence = max(r for r in rows if r[1] <= nth)
            got.append((sequence + (nth - first) // copies, offset + (nth - first) % copies * length, length))
    assert assert_packed(got, 100) <= plain_best_fit(counts.elements(), 100)


def test_configurations_reach_the_optimum():
    columns, used = packing.configurations(np.array([30, 40, 60]), np.array([10, 10, 10]), 100)
    assert abs(used.sum() - 40 / 3) < 1e-6  # ten of 60 + 40, and 30 in threes
    assert (columns.T @ [30, 40, 60] <= 100).all()


def test_rows_that_fit_nowhere_and_own_columns(spark):
    rows = [(None, 1), (0, 2), (2049, 3), (5, 4), (5, 4)]
    got = packing.pack(spark.createDataFrame(rows, "length long, part long")).collect()
    assert [c for c in got[0].asDict()] == ["length", "part", "sequence_id", "offset"]
    assert sorted((r.part, r.sequence_id, r.offset) for r in got if r.length == 5) == [(4, 0, 0), (4, 0, 5)]
    assert all(r.sequence_id is None and r.offset is None for r in got if r.length != 5)


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert packing.pack(packing.encode_pieces(empty, packing.default_tokenizer())).count() == 0


def test_report_columns(spark, tmp_path):
    docs = spark.createDataFrame([(7, "Some text", "x", None)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    row = packing.pack_documents(spark, str(tmp_path)).first()
    packed = np.array(plain_ids("Some text"), "<u4").tobytes()
    assert (row.doc_id, row.length, row.ids_crc32) == (7, len(packed) // 4, zlib.crc32(packed))
