import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkfold.llm import alignment
from sparkfold.llm.byte_bpe import Vocabulary

SCHEMA = "doc_id long, text string, groups string, shard string"


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_FILE}")
    a.encode_special_tokens = True
    with open(f"{folder}/{alignment.BYTE_FILE}") as f:
        spelled = Vocabulary(f.read()).token_bytes
    return a, spelled, SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")


def plain_groups(text, tokenizers):
    """Ids of both tokenizers in groups that end where tokens of both end."""
    a, spelled, b = tokenizers
    if not text:
        return []
    one = [(i, spelled[i]) for i in a.encode(" " + text, add_special_tokens=False).ids]
    two = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        two.append((i, bytes([int(piece[3:-1], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    if not b"".join(t for _, t in one) == b"".join(t for _, t in two) == (" " + text).encode():
        return []
    ends = [set(np.cumsum([len(t) for _, t in x]).tolist()) for x in (one, two)]
    groups, at, j = [([], [])], 0, 0
    for i, token in one:
        groups[-1][0].append(i)
        at += len(token)
        if at in ends[1]:
            reached = sum(len(t) for _, t in two[:j])
            while reached < at:
                groups[-1][1].append(two[j][0])
                reached += len(two[j][1])
                j += 1
            groups.append(([], []))
    return groups[:-1]


def test_documents(spark, tokenizers):
    rng = random.Random(6)  # texts made up for the test
    parts = [
        "The", "don't", "they'll", "'sit", "naïve", "Straße", "1984", "x²", "².", ".", ");", "\r\n", "\r", "  ", "   ", "\t", "\n\n", "\n ", " ",
        "日本語", "👩‍👩‍👧", "<s>", "<|endoftext|>", "<0x0A>", "\x00", " ", "é", "antidisestablishment", "　", "«", "{", "};", "'", "''",
    ]
    texts = [None, "", " ", "\n", "same text", "same text", "with ▁ inside", "word " * 3000, "  two", "a  ", "'s"]
    texts += ["".join(rng.choice(parts) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 25))) for _ in range(600)]
    docs = spark.createDataFrame([(i if i else None, t, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(7)
    folder = "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    got = {r.doc_id or 0: r for r in alignment.align(docs, f"{folder}/{alignment.BYTE_FILE}", f"{folder}/{alignment.PIECE_FILE}").collect()}
    groups = [plain_groups(t, tokenizers) for t in texts]
    links = [[(a, b) for one, two in g for a in one for b in two] for g in groups]
    counts = Counter(pair for pairs in links for pair in set(pairs))
    best = Counter()
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    for i, (group, pairs) in enumerate(zip(groups, links)):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in group)
        assert got[i].groups == text, texts[i]
        assert tuple(got[i])[1:7] == (
            sum(len(a) for a, _ in group), sum(len(b) for _, b in group), len(group), len(pairs),
            sum(counts[p] == best[p[0]] for p in pairs), sum(counts[p] for p in pairs),
        )
    assert sum(map(bool, groups)) > 500


def test_hash_is_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**62, 30_000))
    numbers = alignment.PerfectHash.unpack(alignment.PerfectHash.build(keys).pack())
    assert sorted(numbers.find(keys).tolist()) == list(range(len(keys)))
    assert len(numbers.find(np.arange(10))) == 10


def test_empty_tables(spark):
    folder = "file://" + os.path.abspath(os.environ["TOKENIZER_DIR"])
    for rows in ([], [(1, None, None, None)]):
        docs = spark.createDataFrame(rows, SCHEMA)
        aligned = alignment.align(docs, f"{folder}/{alignment.BYTE_FILE}", f"{folder}/{alignment.PIECE_FILE}")
        assert [tuple(r)[1:] for r in aligned.collect()] == [(0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_a_text_looks_each_word_up_once(tokenizers, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{alignment.BYTE_FILE}") as a, open(f"{folder}/{alignment.PIECE_FILE}", "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    asked = []

    class Watched(type(aligner.index)):
        def __getitem__(self, word):
            asked.append(word)
            return super().__getitem__(word)

    aligner.index = Watched(getattr(aligner.index, "default_factory", None) or {})
    texts = ["so it goes and so it went", "so it stays", ""]
    pairs, counts = aligner.document_pairs(texts)
    assert sorted(asked) == sorted([" so", " it", " goes", " and", " went", " so", " it", " stays"])
    plain = Counter(p for t in texts for p in {(x, y) for a, b in plain_groups(t, tokenizers) for x in a for y in b})
    assert {(p >> 32, p & 0xFFFFFFFF): n for p, n in zip(pairs.tolist(), counts.tolist())} == plain
    # A full memory starts anew and gives the same results.
    monkeypatch.setattr(alignment, "CACHE_WORDS", 3)
    again = [aligner.document_pairs(texts) for _ in range(2)]
    assert all(np.array_equal(p, pairs) and np.array_equal(n, counts) for p, n in again)
