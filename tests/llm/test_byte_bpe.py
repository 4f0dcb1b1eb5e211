import hashlib
import os
import random

import numpy as np
from tokenizers import Tokenizer

from sparkfold.llm import byte_bpe
from sparkfold.llm.lexicon import Lexicon, compile_lexicon

SCHEMA = "doc_id long, text string, ids string"
PATH = byte_bpe.default_tokenizer()


def odd_texts():
    """Texts made up for the test."""
    rng = random.Random(3)
    letters = "abcde\u00e9\u00df'  \n\t.,!12\u0669\uff13\u4e2d\U0001f600\u00a0\u2003\u200b\u3000\u1680\u2028\x1c\x85s"
    return [
        None,
        "",
        "   ",
        "it's they'll  we'd\n\n x",
        "a<|endoftext|> b<|endoftext|>",
        "<|endoftext|>",
        "x" * 5000 + "ab" * 3000,
        *("".join(rng.choice(letters) for _ in range(rng.randrange(1, 200))) for _ in range(300)),
        *("".join(rng.choice("ab's lL\x1c\x00\n\t\x0b.,!_12") for _ in range(rng.randrange(1, 200))) for _ in range(300)),
        "the of and " * 20_000,
    ]


def test_round_trip_equals_the_tokenizers_library(spark):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.TOKENIZER_FILE))
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r for r in byte_bpe.token_digests(docs.repartition(3), PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert got[i].n_tokens == len(ids), repr(text)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), repr(text)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert byte_bpe.token_digests(docs.limit(0), PATH).count() == 0


def test_lexicon_finds_its_words_and_no_others():
    rng = random.Random(1)
    words = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(9))): [rng.randrange(99)] * rng.randrange(4) for _ in range(3000)}
    lexicon = Lexicon(compile_lexicon(words))
    asked = [bytes(rng.choice(b"abcd") for _ in range(rng.randrange(10))) for _ in range(3000)] + list(words)
    for word, rank in zip(asked, lexicon.find(asked).tolist()):
        assert (rank >= 0) == (word in words)
        if rank >= 0:
            assert np.frombuffer(lexicon.packed_ids(rank), "<u4").tolist() == words[word]
    # Shared endings keep the automaton smaller than the sum of its words.
    assert len(lexicon.arcs) < sum(map(len, words)) / 2
    assert Lexicon(compile_lexicon({})).find([b"a", b""]).tolist() == [-1, -1]


def test_frequent_words_come_in_whole_grades(spark):
    texts = ["a b c d"] * 8 + ["a b e"] * 4 + ["a f g h"] + [None, ""]  # made up for the test
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    chosen = lambda limit: {w.strip() for w in byte_bpe.frequent_words(docs, limit)}
    assert chosen(100) == set("abcdefgh")
    assert "a" in chosen(3) and len(byte_bpe.frequent_words(docs, 3)) <= 3
    assert "f" not in chosen(7)
    assert byte_bpe.frequent_words(docs, 0) == byte_bpe.frequent_words(docs.limit(0)) == []
