"""Small hand-built inputs with their expected results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from sparkfold.functions.arrays import last_step_mask, one_hot_at_last_step, pad_right, real_mask
from sparkfold.functions.text import tokenize, word_ngrams
from sparkfold.operators.metrics import accuracy, classification_report, confusion_counts
from sparkfold.operators.params import average_chunks
from sparkfold.operators.vocab import build_label_index, build_vocab, encode_labels, encode_tokens
from sparkfold.sources.corpus import MalformedLinesError, quarantine, read_labeled_text

# Made-up review lines; the last one has no tab, one has an extra field.
LINES = [
    ("part-0", 1, "pos\tGood movie, good cast!"),
    ("part-0", 2, "neg\tBad movie."),
    ("part-1", 1, "pos\tA GOOD plot (10/10)"),
    ("part-1", 2, "neg\tbad\tignored field"),
    ("part-1", 3, "neg\t123 !!!"),
    ("part-1", 4, "no tab here"),
    ("part-1", 1, "pos\tA GOOD plot (10/10)"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "file string, line_no long, line string")


def test_documents_vocab_and_ids(spark, lines):
    docs = read_labeled_text(lines, derive={"tokens": tokenize("text")})
    got = {r.doc_id: (r.label, r.tokens) for r in docs.collect()}
    assert got == {
        0: ("pos", ["good", "movie", "good", "cast"]),
        1: ("neg", ["bad", "movie"]),
        2: ("pos", ["a", "good", "plot"]),
        3: ("neg", ["bad"]),
        4: ("neg", []),
    }
    vocab = {r.token: (r.token_id, r.n) for r in build_vocab(docs).collect()}
    assert vocab == {"good": (2, 3), "bad": (3, 2), "movie": (4, 2), "a": (5, 1), "cast": (6, 1), "plot": (7, 1)}
    labels = {r.label: (r.label_id, r.n) for r in build_label_index(docs).collect()}
    assert labels == {"neg": (0, 3), "pos": (1, 2)}
    ids = {r.doc_id: r.ids for r in encode_tokens(docs, build_vocab(docs)).collect()}
    assert ids == {0: [2, 4, 2, 6], 1: [3, 4], 2: [5, 2, 7], 3: [3], 4: []}
    capped = {r.doc_id: r.ids for r in encode_tokens(docs, build_vocab(docs, min_count=2)).collect()}
    assert capped == {0: [2, 4, 2, 1], 1: [3, 4], 2: [1, 2, 1], 3: [3], 4: []}
    dropped = {r.doc_id: r.ids for r in encode_tokens(docs, build_vocab(docs, min_count=2), use_unk=False).collect()}
    assert dropped == {0: [2, 4, 2], 1: [3, 4], 2: [2], 3: [3], 4: []}
    lab = {r.doc_id: r.label_id for r in encode_labels(docs, build_label_index(docs)).collect()}
    assert lab == {0: 1, 1: 0, 2: 1, 3: 0, 4: 0}


def test_malformed_policy(spark, lines):
    with pytest.raises(MalformedLinesError):
        read_labeled_text(lines, on_malformed="error")
    bad = quarantine(lines).collect()
    assert [(r.file, r.line_no, r.reason) for r in bad] == [("part-1", 4, "no_tab")]


def test_masked_sequences_shapes(spark, lines):
    docs = read_labeled_text(lines, derive={"tokens": tokenize("text")})
    vocab, labels = build_vocab(docs), build_label_index(docs)
    enc = encode_labels(encode_tokens(docs, vocab, id_col="raw"), labels)
    enc = enc.withColumn("n", F.least(F.size("raw"), F.lit(4)))
    n = F.col("n")
    rows = {
        r.doc_id: r
        for r in enc.select(
            "doc_id",
            pad_right("raw", 4).alias("ids"),
            real_mask("raw", 4).alias("mask"),
            one_hot_at_last_step("label_id", n, 2, 4).alias("targets"),
            last_step_mask(n, 4).alias("label_mask"),
        ).collect()
    }
    assert rows[1].ids == [3, 4, 0, 0] and rows[1].mask == [1, 1, 0, 0]
    assert rows[1].targets == [[0, 1, 0, 0], [0, 0, 0, 0]] and rows[1].label_mask == [0, 1, 0, 0]
    assert rows[0].targets == [[0, 0, 0, 0], [0, 0, 0, 1]]
    assert rows[4].ids == [0, 0, 0, 0] and rows[4].targets == [[0, 0, 0, 0], [0, 0, 0, 0]]
    assert rows[4].label_mask == [0, 0, 0, 0]


def test_ngrams_orders(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), ([],), (["x"],)], "t array<string>")
    got = [r.g for r in df.select(word_ngrams("t", 3).alias("g")).collect()]
    assert got == [["a", "b", "c", "a b", "b c", "a b c"], [], ["x"]]


def test_classification_metrics(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (1, 0), (2, 1), (None, 1), (2, None)]
    df = spark.createDataFrame(rows, "label_id int, prediction int")
    acc = accuracy(df).collect()[0]
    assert (acc.n, acc.n_unscored, acc.accuracy) == (6, 2, 0.5)
    report = {r["class"]: r for r in classification_report(confusion_counts(df)).collect()}
    assert report["0"].support == 3 and round(report["0"].f1, 6) == 0.666667
    assert round(report["1"].precision, 6) == 0.333333 and report["1"].recall == 0.5
    assert report["2"].precision == 0 and report["2"].f1 == 0
    assert report["macro"].support == 6
    assert round(report["macro"].precision, 6) == 0.333333
    assert round(report["macro"].recall, 6) == 0.388889
    assert round(report["macro"].f1, 6) == 0.355556


def test_average_chunks_weighting_step_and_idle_workers(spark):
    rows = [
        (1, 0, 0, "w", "weight", 0, 3, [1.0, 2.0]),
        (1, 0, 1, "w", "weight", 0, 1, [5.0, 6.0]),
        (1, 0, 2, "w", "weight", 0, 0, [100.0, 100.0]),
        (1, 0, 0, "_updater", "step", 0, 3, [4.0]),
        (1, 0, 1, "_updater", "step", 0, 1, [7.0]),
        (1, 0, 0, "w", "m", 0, 3, [float("nan"), 1.0]),
        (1, 0, 1, "w", "m", 0, 1, [1.0, 1.0]),
    ]
    df = spark.createDataFrame(rows, "run_id long, round int, worker int, tensor string, slot string, chunk int, "
                                     "n long, values array<double>")
    got = {(r.tensor, r.slot): r for r in average_chunks(df).collect()}
    assert got[("w", "weight")]["values"] == [2.0, 3.0]
    assert got[("w", "weight")].n_workers == 2 and got[("w", "weight")].n_examples == 4
    assert got[("_updater", "step")]["values"] == [7.0]
    m = got[("w", "m")]["values"]
    assert m[0] != m[0] and m[1] == 1.0
