"""Token totals by source, language and tokenizer version, kept up to date by signed deltas.

A batch of changed documents becomes a handful of signed sums (an insert adds, a delete
subtracts, a revised count adds the difference), so a refresh costs what has changed and
never rereads the corpus.  Sums are additive: totals are the sum of all committed batches.

A batch is written under a fresh name and counts only once a marker file names it.
Markers are created atomically and never replaced: repeating a batch, after a crash or by
mistake, changes nothing.

Defined results for odd rows: a null source or language is a group of its own; a null count
counts as 0; repeated rows of one table of counts collapse; an empty batch commits and adds
nothing; extra columns are ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm import byte_bpe
from sparkfold.session import job_folder

GROUP = ("source", "lang", "tokenizer")
SUMS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_path: str, version: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of every document."""
    encoded = byte_bpe.encode(docs.select("doc_id", "source", "lang", "text"), tokenizer_path)
    return encoded.select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), F.expr("octet_length(ids) div 4").alias("n_tokens")
    )


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select("doc_id", *GROUP, "n_tokens").distinct().select(
        *GROUP, F.lit(sign).alias("documents"), (F.lit(sign) * F.coalesce("n_tokens", F.lit(0))).alias("tokens")
    )


def deltas(inserted: DataFrame | None = None, deleted: DataFrame | None = None) -> DataFrame:
    """Signed sums of a batch.  A revised document is in both tables: as it was and as it is."""
    parts = [_signed(t, s) for t, s in ((inserted, 1), (deleted, -1)) if t is not None]
    rows = parts[0] if len(parts) == 1 else parts[0].unionAll(parts[1])
    return rows.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


class TokenRollup:
    """A rollup stored in a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        jvm = spark._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.folder).getFileSystem(spark._jsc.hadoopConfiguration())

    def _marker(self, batch: str):
        return self._path(f"{self.folder}/committed/{batch}")

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch's deltas; False if a batch of this name was committed before."""
        if self._fs.exists(self._marker(batch)):
            return False
        name = f"{batch}-{uuid.uuid4().hex}"
        changes.write.parquet(f"{self.folder}/deltas/{name}")
        # The marker is complete before it gets its name; renaming fails if another writer was first.
        draft = self._path(f"{self.folder}/drafts/{name}")
        out = self._fs.create(draft, False)
        out.write(bytearray(name.encode()))
        out.close()
        self._fs.mkdirs(self._marker(batch).getParent())
        return not self._fs.exists(self._marker(batch)) and self._fs.rename(draft, self._marker(batch))

    def totals(self) -> DataFrame:
        """Documents and tokens of every group that is not empty."""
        if not self._fs.exists(self._path(f"{self.folder}/committed")):
            return self.spark.createDataFrame([], SUMS)
        names = [r.value for r in self.spark.read.text(f"{self.folder}/committed").collect()]
        sums = self.spark.read.schema(SUMS).parquet(*[f"{self.folder}/deltas/{n}" for n in names])
        return (
            sums.groupBy(*GROUP)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents != 0 OR tokens != 0")
        )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a rollup with all documents as its first batch and return its totals."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    rollup = TokenRollup(spark, job_folder(spark, "token-rollup"))
    counts = count_tokens(docs, byte_bpe.default_tokenizer(), "byte_bpe_50k")
    rollup.commit("documents", deltas(inserted=counts))
    return rollup.totals()
