"""Word and label vocabularies, and encoding documents with them.

Ids: 0 pads, 1 marks an unknown word, words start at 2.  Both vocabularies
order entries by count descending, then by the entry's code points, and
number them with the distributed ``with_row_index``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .indexing import with_row_index

PAD_ID = 0
UNKNOWN_ID = 1
FIRST_WORD_ID = 2

# Vocabularies up to this many entries are broadcast to the token side of a join;
# larger ones are joined by shuffle, where adaptive execution splits hot words.
BROADCAST_VOCAB_ROWS = 2_000_000


def word_counts(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``token, n``: occurrences of every token (partial counts are combined map-side)."""
    return (
        docs.select(F.explode(tokens_col).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _rank_entries(counts: DataFrame, key: str, id_col: str, first_id: int) -> DataFrame:
    ranked = with_row_index(
        counts.withColumn("_sf_neg", -F.col("n")), ["_sf_neg", key], "_sf_rank"
    )
    return ranked.select(
        key, (F.col("_sf_rank") + first_id).cast("int").alias(id_col), "n", "_sf_rank"
    )


def vocab_from_counts(counts: DataFrame, min_count: int = 1, max_size: int | None = None) -> DataFrame:
    """``token, token_id, n`` for tokens with n >= min_count, at most ``max_size`` of them."""
    vocab = _rank_entries(counts.filter(F.col("n") >= min_count), "token", "token_id", FIRST_WORD_ID)
    if max_size is not None:
        vocab = vocab.filter(F.col("_sf_rank") < max_size)
    return vocab.drop("_sf_rank")


def build_vocab(
    docs: DataFrame, tokens_col: str = "tokens", min_count: int = 1, max_size: int | None = None
) -> DataFrame:
    return vocab_from_counts(word_counts(docs, tokens_col), min_count, max_size)


def build_label_index(docs: DataFrame, label_col: str = "label") -> DataFrame:
    """``label, label_id, n``: labels as opaque strings, numbered from 0 by document count."""
    counts = (
        docs.filter(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _rank_entries(counts, "label", "label_id", 0).drop("_sf_rank")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_VOCAB_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def encode_tokens(
    docs: DataFrame,
    vocab: DataFrame,
    tokens_col: str = "tokens",
    id_col: str = "ids",
    key_col: str = "doc_id",
    use_unk: bool = True,
    max_tokens: int | None = None,
    broadcast_rows: int = BROADCAST_VOCAB_ROWS,
) -> DataFrame:
    """Add ``id_col``: the token ids of each document in order.

    Unlisted tokens become 1 with ``use_unk``, else they are dropped.  With
    ``max_tokens`` only the first tokens are encoded, which keeps the exploded
    table small when sequences are cut to a fixed length anyway.  Documents are
    hash-partitioned on ``key_col``, which must be unique, once; exploding, a broadcast
    lookup and the regrouping then stay inside those partitions.  A document's other
    columns go with its first token, so its row is neither read twice nor joined.
    """
    tokens = F.col(tokens_col)
    if max_tokens is not None:
        tokens = F.slice(tokens, 1, max_tokens)
    rest = [c for c in docs.columns if c != key_col]
    row = F.when(F.coalesce("_sf_pos", F.lit(0)) == 0, F.struct(F.lit(0).alias("_sf_none"), *rest))
    exploded = (
        docs.repartition(key_col)
        .select("*", F.posexplode_outer(tokens).alias("_sf_pos", "_sf_token"))
        .select(key_col, row.alias("_sf_row"), "_sf_pos", F.col("_sf_token").alias("token"))
    )
    lookup = broadcast_if_small(
        vocab.select("token", F.col("token_id").alias("_sf_id")), broadcast_rows
    )
    joined = exploded.join(lookup, "token", "left")
    token_id = F.coalesce("_sf_id", F.lit(UNKNOWN_ID)) if use_unk else F.col("_sf_id")
    pair = F.when(
        F.col("_sf_pos").isNotNull() & token_id.isNotNull(),
        F.struct(F.col("_sf_pos"), token_id.alias("_sf_id")),
    )
    grouped = joined.groupBy(key_col).agg(
        F.array_sort(F.collect_list(pair)).alias("_sf_pairs"), F.first("_sf_row", ignorenulls=True).alias("_sf_row")
    )
    kept = [F.col(c) if c == key_col else F.col("_sf_row")[c].alias(c) for c in docs.columns if c != id_col]
    return grouped.select(*kept, F.transform("_sf_pairs", lambda p: p["_sf_id"]).alias(id_col))


def encode_labels(docs: DataFrame, label_index: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_id`` from the label index; unseen or null labels get null."""
    index = label_index.select(F.col("label").alias(label_col), "label_id")
    return docs.join(broadcast_if_small(index), label_col, "left")
