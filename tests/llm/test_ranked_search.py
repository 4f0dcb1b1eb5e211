import math
import random
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from sparkfold.llm import ranked_search

SCHEMA = "doc_id long, text string, query_id string"


def plain_scores(rows, query):
    """BM25 of every document, one by one."""
    words = {d: re.findall("[a-z0-9]+", (t or "").lower()) for d, t, _ in rows}
    mean = sum(map(len, words.values())) / len(words)
    df = Counter(w for ws in words.values() for w in set(ws))
    scores = {}
    for d, ws in words.items():
        counts = Counter(ws)
        scores[d] = sum(
            math.log1p((len(words) - df[w] + 0.5) / (df[w] + 0.5)) * counts[w] * 2.2 / (counts[w] + 1.2 * (0.25 + 0.75 * len(ws) / mean))
            for w in set(re.findall("[a-z0-9]+", (query or "").lower()))
            if counts[w]
        )
    return scores


def test_best_documents_equal_a_full_scan(spark):
    rng = random.Random(8)  # texts made up for the test
    word = lambda: f"W{int(rng.paretovariate(0.6)) % 700}"
    rows = [(i, " ".join(word() for _ in range(rng.choice([1, 5, 40, 200]))), "x") for i in range(600)]
    rows += [(1000 + i, rows[7][1], "x") for i in range(30)] + [(2000, None, "x"), (2001, "", "x"), (2002, "the " * 30_000, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    asked = {1: rows[7][1], 2: rows[50][1], 3: "w1 unheard", 4: None, 5: "unheard", 6: rows[51][1] + " the"}
    queries = spark.createDataFrame(list(asked.items()), "query_id long, text string")
    got = {}
    for r in ranked_search.top_documents(docs, queries, k=7, shard_chars=50_000).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.doc_id, r.score))
    for q, text in asked.items():
        scores = plain_scores(rows, text)
        best = sorted((d for d in scores if scores[d] > 0), key=lambda d: (-round(scores[d], 9), d))[:7]
        assert [d for _, d, _ in sorted(got.get(q, []))] == best, q
        assert all(abs(s - scores[d]) < 1e-6 for _, d, s in got.get(q, []))
    assert ranked_search.top_documents(docs.limit(0), queries.limit(0)).count() == 0


def test_documents_are_sent_once(spark):
    # However many shards and queries there are, neither is copied for the other.
    docs = spark.createDataFrame([(i, f"word{i % 7} word{i % 5}") for i in range(200)], "doc_id long, text string")
    found = ranked_search.top_documents(docs, docs.withColumnRenamed("doc_id", "query_id"), k=3, shard_chars=500)
    assert "Generate" not in found._jdf.queryExecution().toString()
    assert found.where("rank = 1").count() == 200


def test_even_parts_are_searched_where_they_are_read(spark):
    even = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "concat('word', id % 7, ' word', id % 5) AS text")
    queries = even.where("doc_id < 20").withColumnRenamed("doc_id", "query_id")
    # One part holds nearly all the text, so its documents are dealt out.
    uneven = even.withColumn("text", F.when(F.col("doc_id") < 100, F.repeat(F.concat("text", F.lit(" ")), 50)).otherwise(F.col("text")))
    for docs, moved in [(even, False), (uneven, True)]:
        found = ranked_search.top_documents(docs, queries, k=3, shard_chars=500)
        assert ("RepartitionByExpression" in found._jdf.queryExecution().toString()) == moved
        rows = [(*r, "") for r in docs.collect()]
        got = {(r.query_id, r.rank): r.doc_id for r in found.collect()}
        for query in queries.collect():
            scores = plain_scores(rows, query.text)
            best = sorted(scores, key=lambda d: (-round(scores[d], 9), d))[:3]
            assert [got[query.query_id, rank] for rank in (1, 2, 3)] == best


def test_shards_stay_within_their_size():
    texts = pa.array(["word " * 20, "", None, "word " * 30] * 50)
    batch = pa.record_batch([pa.array(range(200)), texts], ["doc_id", "text"])
    pieces = list(ranked_search._pieces(iter([batch, batch.slice(0, 0)]), 2000))
    assert max(p.column("text").nbytes for p in pieces) < 2500
    assert [i for p in pieces for i in p.column("doc_id").to_pylist()] == [i for i in range(200) if i % 4 in (0, 3)]
