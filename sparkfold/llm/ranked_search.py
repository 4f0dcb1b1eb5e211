"""Exact top-k search with BM25 over sharded inverted indexes.

Document frequencies, their number and mean length are taken over the whole corpus, so
scores from different shards compare.  A task indexes the documents it reads in shards of
bounded text and streams all queries past each index; documents are sent to other tasks,
once, only if the table is read in uneven parts.  The scores of a shard's frequent terms are
a matrix, which a block of queries is multiplied with; rarer terms add their postings.  A
task keeps the k best documents of each query, and only documents of later shards that reach
the k-th of their scores are looked at.  Tasks return their k best, which are merged exactly.

Queries are read from the shared checkpoint folder, which pyarrow must be able to open.

Defined results for odd rows: a query's repeated words count once; null and blank texts
find nothing and are never found; ties go to the smaller doc_id; rows that share a doc_id
are separate documents; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.license_scan import split_words
from sparkfold.session import job_folder, ship_package

K1, B = 1.2, 0.75
TOP_K = 10
SHARD_CHARS = 40_000_000
#: Queries that are read at a time.
QUERY_BATCH = 2048
#: Scores of queries and documents that are held at a time.
BLOCK_SCORES = 1 << 21
#: Terms in more than this share of a shard's documents are scored for all of them.
FREQUENT = 0.1
#: Tasks for each core, at most: each one returns k documents for every query.
TASKS_PER_CORE = 4
#: A part of the table is too large beyond this multiple of a core's share of the text.
UNEVEN = 1.5


class ShardIndex:
    """An inverted index of one shard; ``texts`` are words joined by single spaces, none of them empty."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, mean_words: float):
        self.ids, n = ids, len(ids)
        words = pc.split_pattern(texts, " ")
        lengths = pc.list_value_length(words).to_numpy()
        coded = words.flatten().dictionary_encode()
        self.vocabulary = coded.dictionary
        places = coded.indices.to_numpy().astype(np.int64)
        del words, coded
        places *= n
        places += np.repeat(np.arange(n), lengths)
        places.sort()
        first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
        counts = np.diff(first, append=len(places))
        term, self.docs = np.divmod(places[first], n)
        del places, first
        norm = K1 * (1 - B + B * lengths / max(mean_words, 1e-9))
        self.shares = counts * (K1 + 1) / (counts + norm[self.docs])
        self.starts = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))
        frequent = np.flatnonzero(np.diff(self.starts) > FREQUENT * n)
        self.column = np.full(len(self.vocabulary), -1)
        self.column[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((len(frequent), n))
        own = self.column[term] >= 0
        self.dense[self.column[term[own]], self.docs[own]] = self.shares[own]

    def scores(self, terms: pa.ListArray) -> Iterator[np.ndarray]:
        """Every document's score, for one query ``[(term, idf)]`` after another."""
        n, (names, weights) = len(self.ids), terms.flatten().flatten()
        known = pc.index_in(names, value_set=self.vocabulary)
        found = known.is_valid().to_numpy(zero_copy_only=False)
        codes, idf = known.drop_null().to_numpy(), weights.to_numpy()[found]
        query = np.repeat(np.arange(len(terms)), pc.list_value_length(terms).to_numpy())[found]
        of_term = np.zeros(len(self.vocabulary))
        of_term[codes] = idf
        added = self.shares * np.repeat(of_term, np.diff(self.starts))
        columns = self.column[codes]
        block = max(1, BLOCK_SCORES // n)
        for first in range(0, len(terms), block):
            size = min(block, len(terms) - first)
            a, b = np.searchsorted(query, [first, first + size])
            dense = columns[a:b] >= 0
            asked = np.zeros((size, len(self.dense)))
            np.add.at(asked, (query[a:b][dense] - first, columns[a:b][dense]), idf[a:b][dense])
            sums = asked @ self.dense
            rare, of_query = codes[a:b][~dense], query[a:b][~dense] - first
            slices = [slice(*ends) for ends in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist())]
            ends = np.searchsorted(of_query, np.arange(size + 1)).tolist()
            for row, c, d in zip(sums, ends, ends[1:]):
                if c < d:
                    docs = np.concatenate([self.docs[s] for s in slices[c:d]])
                    row += np.bincount(docs, np.concatenate([added[s] for s in slices[c:d]]), n)
                yield row


class BestDocuments:
    """The k best documents found so far for each of some queries; a score of zero marks a free place."""

    def __init__(self, queries: int, k: int):
        self.ids, self.scores = np.zeros((queries, k), np.int64), np.zeros((queries, k))

    def add(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        k, least = self.scores.shape[1], self.scores[query, -1]
        rows = np.flatnonzero(scores >= least - 1e-8 if least else scores > 0)
        if len(rows) > k:
            reached = scores[rows]
            rows = rows[reached >= np.partition(reached, -k)[-k] - 1e-8]
        if len(rows):
            # Shards add terms in different orders; rounded scores of equal texts tie.
            scores = np.concatenate([self.scores[query], np.round(scores[rows], 9)])
            ids = np.concatenate([self.ids[query], ids[rows]])
            best = np.lexsort((ids, -scores))[:k]
            self.ids[query], self.scores[query] = ids[best], scores[best]


def _frequencies(words: DataFrame) -> DataFrame:
    """``term, count`` over all documents; the empty term counts the documents, and has their ``n_words``."""
    terms = F.explode(F.array_append(F.array_distinct("words"), F.lit(""))).alias("term")
    whole = F.col("term") == ""
    return (
        words.select(F.size("words").alias("size"), terms)
        .groupBy("term")
        .agg(F.count("*").alias("count"), F.sum(F.when(whole, F.col("size"))).alias("n_words"))
    )


def _weighted_queries(frequency: DataFrame, queries: DataFrame, n_docs: int) -> DataFrame:
    """``query_id, terms, idf`` with inverse document frequencies over all documents."""
    asked = queries.select("query_id", F.explode(F.array_distinct("words")).alias("term"))
    idf = F.log1p((n_docs - F.col("count") + 0.5) / (F.col("count") + 0.5))
    return (
        asked.join(frequency.select("term", "count"), "term", "left")
        .withColumn("count", F.coalesce("count", F.lit(0)))
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", idf.alias("idf")))).alias("terms"))
    )


def _stored_batches(folder: str) -> Iterator[pa.RecordBatch]:
    """Rows of a table in the shared folder, always in the same order."""
    files, path = fs.FileSystem.from_uri(folder)
    for info in sorted(files.get_file_info(fs.FileSelector(path)), key=lambda info: info.path):
        if info.path.endswith(".parquet"):
            with files.open_input_file(info.path) as file:
                yield from pq.ParquetFile(file).iter_batches(QUERY_BATCH)


def _pieces(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Rows with words, in pieces of about ``most`` bytes of text or fewer."""
    for batch in batches:
        batch = batch.filter(pc.not_equal(batch.column("text"), ""))
        rows = math.ceil(len(batch) / (batch.column("text").nbytes // most + 1))
        for start in range(0, len(batch), rows or 1):
            yield batch.slice(start, rows)


def _spread(docs: DataFrame, shard_chars: int) -> DataFrame:
    """Documents in the parts they are read in, or dealt out anew if one part would hold up the others."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    parts = docs.groupBy(F.spark_partition_id().alias("part")).agg(F.sum(F.length("text")).alias("chars"))
    n_chars, largest = (n or 0 for n in parts.agg(F.sum("chars"), F.max("chars")).first())
    if largest <= max(shard_chars, UNEVEN * n_chars / cores):
        return docs.coalesce(TASKS_PER_CORE * cores)
    return docs.repartition(min(math.ceil(n_chars / shard_chars), TASKS_PER_CORE * cores), "doc_id")


def top_documents(docs: DataFrame, queries: DataFrame, k: int = TOP_K, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """``query_id, rank, doc_id, score``: the k best documents for each row ``query_id, text``."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = job_folder(spark, "ranked_search")
    words = docs.select("doc_id", split_words(F.col("text")).alias("words"))
    _frequencies(words).write.parquet(f"{folder}/frequencies")
    frequency = spark.read.parquet(f"{folder}/frequencies")
    n_docs, n_words = frequency.where("term = ''").agg(F.sum("count"), F.sum("n_words")).first()
    asked = queries.select("query_id", split_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    _weighted_queries(frequency, asked, n_docs or 0).write.parquet(f"{folder}/queries")
    n_queries = spark.read.parquet(f"{folder}/queries").count()
    mean_words = (n_words or 0) / max(1, n_docs or 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(n_queries, k)
        held, size = [], 0

        def search_shard() -> None:
            shard, query = pa.Table.from_batches(held).combine_chunks(), 0
            held.clear()
            index = ShardIndex(shard.column("doc_id").to_numpy(), shard.column("text").combine_chunks(), mean_words)
            del shard
            for asked in _stored_batches(f"{folder}/queries"):
                for query, scores in enumerate(index.scores(asked.column("terms")), query):
                    best.add(query, index.ids, scores)
                query += 1

        for batch in _pieces(batches, shard_chars):
            if held and size + batch.column("text").nbytes > shard_chars:
                search_shard()
                size = 0
            held.append(batch)
            size += batch.column("text").nbytes
        if held:
            search_shard()
        first = 0
        for asked in _stored_batches(f"{folder}/queries"):
            of_batch = slice(first, first + len(asked))
            first += len(asked)
            query, place = np.nonzero(best.scores[of_batch])
            found = [asked.column("query_id").take(pa.array(query)), best.ids[of_batch][query, place], best.scores[of_batch][query, place]]
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["query_id", "doc_id", "score"])

    found = (
        _spread(docs.select("doc_id", "text"), shard_chars)
        .select("doc_id", F.array_join(split_words(F.col("text")), " ").alias("text"))
        .mapInArrow(search, "query_id long, doc_id long, score double")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select(
        "query_id", "rank", "doc_id", "score"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches for every document whose id is divisible by 100, among all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return top_documents(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))
