import re

from sparkfold.llm import quality_rules as quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string"


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = {}
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(covered),
    )


# Texts made up for the test.
TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a b",
    "a b c",
    "a a a a",
    "a b a b a b c a b\nx\nx\n \n",
    "Zu der Stadt \U0001f600 # | <b> a\x0bb\x0cc",
    "the cat is on the mat and it was with a dog for this by that to be or not " * 4,
    " ".join(f"w{i} the" for i in range(30_000)) + " w1 the w2",
]


def test_counts_equal_a_plain_count(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(4, TEXTS[4], None)]
    judged = quality.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(judged) == len(rows)
    for row in judged:
        want = expected(TEXTS[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def test_filter_keeps_clean_rows_whole(spark):
    clean = " ".join(f"word{i} of the" for i in range(40))
    noisy = " ".join(f"word{i}### of&&& the%%%" for i in range(40))
    docs = spark.createDataFrame([(1, clean, "x"), (2, noisy, "y"), (3, None, "z")], SCHEMA)
    assert [tuple(r) for r in quality.keep_good_documents(docs).collect()] == [(1, clean, "x")]
    assert quality.keep_good_documents(docs.limit(0)).count() == 0
