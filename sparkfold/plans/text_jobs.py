"""Jobs over a labelled text corpus (the ``corpus_lines`` table of a tables folder).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.arrays import last_step_mask, one_hot_at_last_step, pad_right, real_mask
from ..functions.text import normalize_text, remove_words, tokenize, word_ngrams
from ..operators.indexing import with_row_index
from ..operators.vocab import (
    UNKNOWN_ID,
    build_label_index,
    build_vocab,
    encode_labels,
    encode_tokens,
    word_counts,
)
from ..session import job_folder
from ..sources.corpus import labeled_lines, quarantine, read_labeled_text
from ..sources.models import load_vocab, save_vocab
from ..sources.tables import read_table, write_versioned

SEQUENCE_LENGTH = 32
STOP_WORDS = ["dek", "ul", "lum", "pra", "os"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_labeled_text(read_table(spark, tables_dir, "corpus_lines"))


def tokenized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered documents with their token lists."""
    lines = read_table(spark, tables_dir, "corpus_lines")
    return read_labeled_text(lines, derive={"tokens": tokenize("text")})


def labeled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and texts for jobs that need no document numbers."""
    return labeled_lines(read_table(spark, tables_dir, "corpus_lines")).select("label", "text")


def labeled_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels and token lists for jobs that need no document numbers."""
    return labeled_texts(spark, tables_dir).select("label", tokenize("text").alias("tokens"))


# --- SQL building blocks -------------------------------------------------

DOCUMENTS_CTE = """
lines AS (
  SELECT file, line_no, any_value(line) AS line FROM corpus_lines GROUP BY file, line_no
), numbered AS (
  SELECT file, line_no, line, (row_number() OVER (ORDER BY file, line_no) - 1)::BIGINT AS doc_id
  FROM lines
), documents AS (
  SELECT doc_id, file, line_no, split_part(line, chr(9), 1) AS label,
         split_part(line, chr(9), 2) AS text
  FROM numbered
  WHERE strpos(line, chr(9)) > 0 AND split_part(line, chr(9), 1) <> ''
    AND split_part(line, chr(9), 2) <> ''
), tok AS (
  SELECT doc_id, label, file, line_no,
         regexp_extract_all(regexp_replace(lower(text), '[0-9.:,"''()\\[\\]|/?!;]', '', 'g'),
                            '[^ \\t\\n\\r\\f]+') AS tokens
  FROM documents
), counts AS (
  SELECT token, count(*)::BIGINT AS n FROM (SELECT unnest(tokens) AS token FROM tok) GROUP BY token
)"""


def _vocab_cte(min_count: int, name: str = "vocab") -> str:
    return f""", {name} AS (
  SELECT token, (row_number() OVER (ORDER BY n DESC, token) + 1)::INTEGER AS token_id, n
  FROM counts WHERE n >= {min_count}
)"""


LABELS_CTE = """, label_index AS (
  SELECT label, (row_number() OVER (ORDER BY n DESC, label) - 1)::INTEGER AS label_id, n
  FROM (SELECT label, count(*)::BIGINT AS n FROM documents GROUP BY label)
)"""


def _encoded_cte(use_unk: bool, limit: int | None = None) -> str:
    pos_filter = f"WHERE pos <= {limit}" if limit else ""
    id_expr = "coalesce(v.token_id, 1)" if use_unk else "v.token_id"
    keep = "" if use_unk else "AND v.token_id IS NOT NULL"
    return f""", exploded AS (
  SELECT doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS pos FROM tok
), enc AS (
  SELECT t.doc_id,
         coalesce(list({id_expr} ORDER BY e.pos) FILTER (WHERE e.pos IS NOT NULL {keep}),
                  []::INTEGER[]) AS ids
  FROM tok t
  LEFT JOIN (SELECT * FROM exploded {pos_filter}) e ON e.doc_id = t.doc_id
  LEFT JOIN vocab v ON v.token = e.token
  GROUP BY t.doc_id
)"""


# --- parsing -------------------------------------------------------------

def read_labeled_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed documents with their stable ids; malformed lines are skipped."""
    return documents(spark, tables_dir)


READ_LABELED_TEXT_SQL = f"WITH {DOCUMENTS_CTE} SELECT doc_id, file, line_no, label, text FROM documents"


def quarantine_malformed_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be parsed, with the reason; also written to a quarantine table."""
    bad = quarantine(read_table(spark, tables_dir, "corpus_lines"))
    target = write_versioned(bad, f"{out_dir or job_folder(spark, 'quarantine')}/quarantine")
    return spark.read.parquet(target).select("file", "line_no", "line", "reason")


QUARANTINE_MALFORMED_LINES_SQL = """
WITH lines AS (
  SELECT file, line_no, any_value(line) AS line FROM corpus_lines GROUP BY file, line_no
)
SELECT file, line_no, line,
       CASE WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
            WHEN split_part(line, chr(9), 1) = '' THEN 'empty_label'
            ELSE 'empty_text' END AS reason
FROM lines
WHERE strpos(line, chr(9)) = 0 OR split_part(line, chr(9), 1) = '' OR split_part(line, chr(9), 2) = ''
"""


def normalize_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir).select("doc_id", normalize_text("text").alias("clean"))


NORMALIZE_TEXT_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT doc_id, regexp_replace(lower(text), '[0-9.:,"''()\\[\\]|/?!;]', '', 'g') AS clean FROM documents"""


def tokenize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenized(spark, tables_dir).select(
        "doc_id", "tokens", F.size("tokens").cast("int").alias("n_tokens")
    )


TOKENIZE_TEXT_SQL = f"WITH {DOCUMENTS_CTE} SELECT doc_id, tokens, len(tokens)::INTEGER AS n_tokens FROM tok"


def remove_stop_words(spark: SparkSession, tables_dir: str, words=tuple(STOP_WORDS)) -> DataFrame:
    docs = tokenized(spark, tables_dir)
    kept = remove_words("tokens", words)
    return docs.select(
        "doc_id",
        kept.alias("tokens"),
        (F.size("tokens") - F.size(kept)).cast("int").alias("n_removed"),
    )


REMOVE_STOP_WORDS_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT doc_id, list_filter(tokens, lambda t: t NOT IN ('dek', 'ul', 'lum', 'pra', 'os')) AS tokens,
       (len(tokens) - len(list_filter(tokens, lambda t: t NOT IN ('dek', 'ul', 'lum', 'pra', 'os'))))::INTEGER
         AS n_removed
FROM tok"""


def add_ngrams(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return tokenized(spark, tables_dir).select("doc_id", word_ngrams("tokens", n).alias("grams"))


ADD_NGRAMS_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT doc_id,
       list_concat(tokens,
         CASE WHEN len(tokens) >= 2
              THEN list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1])
              ELSE []::VARCHAR[] END) AS grams
FROM tok"""


# --- vocabularies ----------------------------------------------------------

def word_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(labeled_tokens(spark, tables_dir))


WORD_COUNTS_SQL = f"WITH {DOCUMENTS_CTE} SELECT token, n FROM counts"


def build_vocab_job(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    return build_vocab(labeled_tokens(spark, tables_dir), min_count=min_count)


BUILD_VOCAB_SQL = f"WITH {DOCUMENTS_CTE}{_vocab_cte(5)} SELECT token, token_id, n FROM vocab"


def build_vocab_capped(spark: SparkSession, tables_dir: str, max_size: int = 20000) -> DataFrame:
    return build_vocab(labeled_tokens(spark, tables_dir), min_count=1, max_size=max_size)


BUILD_VOCAB_CAPPED_SQL = f"""WITH {DOCUMENTS_CTE}{_vocab_cte(1)}
SELECT token, token_id, n FROM vocab WHERE token_id < 20002"""


def build_label_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_label_index(labeled_texts(spark, tables_dir))


BUILD_LABEL_INDEX_SQL = f"WITH {DOCUMENTS_CTE}{LABELS_CTE} SELECT label, label_id, n FROM label_index"


def corpus_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: documents, tokens, distinct words, true longest document, labels, empty documents."""
    docs = labeled_tokens(spark, tables_dir).select("label", F.size("tokens").alias("k"), "tokens")
    per_doc = docs.agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.coalesce(F.sum("k"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.max("k").cast("int").alias("max_length"),
        F.count_distinct("label").alias("n_labels"),
        F.count(F.when(F.col("k") == 0, 1)).alias("n_empty"),
    )
    words = word_counts(docs).agg(F.count(F.lit(1)).alias("n_words"))
    both = per_doc.unionByName(words, allowMissingColumns=True)
    cols = ["n_documents", "n_tokens", "n_words", "max_length", "n_labels", "n_empty"]
    return both.agg(*[F.max(c).alias(c) for c in cols])


CORPUS_STATS_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT (SELECT count(*) FROM documents)::BIGINT AS n_documents,
       (SELECT coalesce(sum(len(tokens)), 0) FROM tok)::BIGINT AS n_tokens,
       (SELECT count(*) FROM counts)::BIGINT AS n_words,
       (SELECT max(len(tokens)) FROM tok)::INTEGER AS max_length,
       (SELECT count(DISTINCT label) FROM documents)::BIGINT AS n_labels,
       (SELECT count(*) FROM tok WHERE len(tokens) = 0)::BIGINT AS n_empty"""


# --- encoding ---------------------------------------------------------------

def _encoded(spark, tables_dir, min_count=5, use_unk=True, max_tokens=None):
    docs = tokenized(spark, tables_dir).select("doc_id", "tokens")
    vocab = build_vocab(labeled_tokens(spark, tables_dir), min_count=min_count)
    return encode_tokens(docs, vocab, use_unk=use_unk, max_tokens=max_tokens)


def encode_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc = _encoded(spark, tables_dir)
    return enc.select(
        "doc_id",
        "ids",
        F.size(F.filter("ids", lambda i: i == UNKNOWN_ID)).cast("int").alias("n_unknown"),
    )


ENCODE_TOKENS_SQL = f"""WITH {DOCUMENTS_CTE}{_vocab_cte(5)}{_encoded_cte(True)}
SELECT doc_id, ids, len(list_filter(ids, lambda i: i = 1))::INTEGER AS n_unknown FROM enc"""


def encode_tokens_no_unk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _encoded(spark, tables_dir, use_unk=False).select("doc_id", "ids")


ENCODE_TOKENS_NO_UNK_SQL = f"""WITH {DOCUMENTS_CTE}{_vocab_cte(5)}{_encoded_cte(False)}
SELECT doc_id, ids FROM enc"""


def encode_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = documents(spark, tables_dir)
    return encode_labels(docs, build_label_index(docs)).select("doc_id", "label", "label_id")


ENCODE_LABELS_SQL = f"""WITH {DOCUMENTS_CTE}{LABELS_CTE}
SELECT d.doc_id, d.label, l.label_id FROM documents d LEFT JOIN label_index l ON l.label = d.label"""


def pad_sequences(spark: SparkSession, tables_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    enc = _encoded(spark, tables_dir, max_tokens=length).withColumnRenamed("ids", "_sf_ids")
    return enc.select(
        "doc_id",
        pad_right("_sf_ids", length).alias("ids"),
        real_mask("_sf_ids", length).alias("feature_mask"),
        F.least(F.size("_sf_ids"), F.lit(length)).cast("int").alias("n_tokens"),
    )


def _padded_sql(length: int) -> str:
    return f"""list_concat(ids[1:{length}], list_transform(range(len(ids[1:{length}]), {length}), lambda x: 0))"""


def _mask_sql(length: int) -> str:
    return (
        f"list_transform(range(0, {length}), lambda x: CASE WHEN x < least(len(ids), {length}) "
        "THEN 1 ELSE 0 END)"
    )


PAD_SEQUENCES_SQL = f"""WITH {DOCUMENTS_CTE}{_vocab_cte(5)}{_encoded_cte(True)}
SELECT doc_id, {_padded_sql(32)} AS ids, {_mask_sql(32)} AS feature_mask,
       least(len(ids), 32)::INTEGER AS n_tokens
FROM enc"""


def sequence_targets(spark: SparkSession, tables_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    docs = tokenized(spark, tables_dir)
    index = build_label_index(docs)
    n_classes = index.count()
    labelled = encode_labels(docs, index)
    n = F.least(F.size("tokens"), F.lit(length))
    return labelled.select(
        "doc_id",
        one_hot_at_last_step("label_id", n, n_classes, length).alias("targets"),
        last_step_mask(n, length).alias("label_mask"),
    )


SEQUENCE_TARGETS_SQL = f"""WITH {DOCUMENTS_CTE}{LABELS_CTE}, sized AS (
  SELECT t.doc_id, l.label_id, least(len(t.tokens), 32) AS n
  FROM tok t JOIN label_index l ON l.label = t.label
)
SELECT doc_id,
       list_transform(range(0, (SELECT count(*) FROM label_index)::INTEGER),
         lambda c: list_transform(range(0, 32), lambda s: CASE WHEN c = label_id AND s = n - 1 THEN 1 ELSE 0 END))
         AS targets,
       list_transform(range(0, 32), lambda s: CASE WHEN s = n - 1 THEN 1 ELSE 0 END) AS label_mask
FROM sized"""


def masked_sequences(
    spark: SparkSession, tables_dir: str, length: int = SEQUENCE_LENGTH, out_dir: str | None = None
) -> DataFrame:
    """Fixed-length id rows with masks and label ids; stores the vocabulary and label index used."""
    docs = tokenized(spark, tables_dir).select("doc_id", "label", "tokens")
    words = labeled_tokens(spark, tables_dir)
    vocab, index = build_vocab(words, min_count=1), build_label_index(words)
    save_vocab(vocab, index, out_dir or job_folder(spark, "masked_sequences"))
    enc = encode_labels(encode_tokens(docs, vocab, id_col="_sf_ids", max_tokens=length), index)
    return enc.select(
        "doc_id",
        "label_id",
        F.least(F.size("_sf_ids"), F.lit(length)).cast("int").alias("n_tokens"),
        pad_right("_sf_ids", length).alias("ids"),
        real_mask("_sf_ids", length).alias("feature_mask"),
    )


MASKED_SEQUENCES_SQL = f"""WITH {DOCUMENTS_CTE}{_vocab_cte(1)}{LABELS_CTE}{_encoded_cte(True, 32)}
SELECT e.doc_id, l.label_id, least(len(ids), 32)::INTEGER AS n_tokens,
       {_padded_sql(32)} AS ids, {_mask_sql(32)} AS feature_mask
FROM enc e JOIN documents d ON d.doc_id = e.doc_id JOIN label_index l ON l.label = d.label"""


def with_row_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed documents numbered 0..n-1 by (file, line_no)."""
    docs = documents(spark, tables_dir).select("file", "line_no")
    return with_row_index(docs, ["file", "line_no"], "row_index")


WITH_ROW_INDEX_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT file, line_no, (row_number() OVER (ORDER BY file, line_no) - 1)::BIGINT AS row_index
FROM documents"""


# --- profiles -----------------------------------------------------------------

def _first_k_reaching(share_num: int, share_den: int):
    return F.min(
        F.when(F.col("cum") * share_den >= F.col("total") * share_num, F.col("k"))
    )


def sequence_length_profile(spark: SparkSession, tables_dir: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Per label: counts, exact p50/p90 from a length histogram, longest, cut tokens and padding."""
    docs = labeled_tokens(spark, tables_dir).select("label", F.size("tokens").alias("k"))
    hist = docs.groupBy("label", "k").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("label").orderBy("k")
    cum = hist.select(
        "label",
        "k",
        "c",
        F.sum("c").over(w).alias("cum"),
        F.sum("c").over(Window.partitionBy("label")).alias("total"),
    )
    return cum.groupBy("label").agg(
        F.sum("c").cast("bigint").alias("n_docs"),
        F.coalesce(F.sum(F.when(F.col("k") == 0, F.col("c"))), F.lit(0)).cast("bigint").alias("n_empty"),
        _first_k_reaching(1, 2).cast("int").alias("p50"),
        _first_k_reaching(9, 10).cast("int").alias("p90"),
        F.max("k").cast("int").alias("max_len"),
        F.sum(F.greatest(F.col("k") - length, F.lit(0)) * F.col("c")).cast("bigint").alias("tokens_cut"),
        F.sum(F.greatest(F.lit(length) - F.col("k"), F.lit(0)) * F.col("c")).cast("bigint").alias("pad_cells"),
    )


SEQUENCE_LENGTH_PROFILE_SQL = f"""WITH {DOCUMENTS_CTE}, hist AS (
  SELECT label, len(tokens) AS k, count(*) AS c FROM tok GROUP BY label, len(tokens)
), cum AS (
  SELECT label, k, c, sum(c) OVER (PARTITION BY label ORDER BY k) AS cum,
         sum(c) OVER (PARTITION BY label) AS total
  FROM hist
)
SELECT label, sum(c)::BIGINT AS n_docs, coalesce(sum(c) FILTER (WHERE k = 0), 0)::BIGINT AS n_empty,
       min(k) FILTER (WHERE cum * 2 >= total * 1)::INTEGER AS p50,
       min(k) FILTER (WHERE cum * 10 >= total * 9)::INTEGER AS p90,
       max(k)::INTEGER AS max_len,
       sum(greatest(k - 32, 0) * c)::BIGINT AS tokens_cut,
       sum(greatest(32 - k, 0) * c)::BIGINT AS pad_cells
FROM cum GROUP BY label"""


COVERAGE_MIN_COUNTS = (1, 2, 5, 20)


def vocab_coverage(spark: SparkSession, tables_dir: str, min_counts=COVERAGE_MIN_COUNTS) -> DataFrame:
    """Share of each label's tokens outside the vocabulary, for several minimum counts."""
    docs = labeled_tokens(spark, tables_dir)
    per_label = docs.select("label", F.explode("tokens").alias("token")).groupBy("label", "token").agg(
        F.count(F.lit(1)).alias("c")
    )
    totals = word_counts(docs)
    joined = per_label.join(totals, "token")
    label_tokens = docs.groupBy("label").agg(F.sum(F.size("tokens")).cast("bigint").alias("n_tokens"))
    unknown = joined.groupBy("label").agg(
        *[
            F.sum(F.when(F.col("n") < m, F.col("c")).otherwise(0)).alias(f"u{m}")
            for m in min_counts
        ]
    )
    sizes = totals.select(
        F.explode(
            F.array(*[F.when(F.col("n") >= m, F.lit(m)) for m in min_counts])
        ).alias("min_count")
    ).filter(F.col("min_count").isNotNull()).groupBy("min_count").agg(
        F.count(F.lit(1)).cast("bigint").alias("vocab_size")
    )
    levels = label_tokens.join(unknown, "label", "left").select(
        "label",
        "n_tokens",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("min_count"),
                        F.coalesce(F.col(f"u{m}"), F.lit(0)).cast("bigint").alias("n_unknown"),
                    )
                    for m in min_counts
                ]
            )
        ).alias("s"),
    ).select("label", "n_tokens", "s.min_count", "s.n_unknown")
    return levels.join(F.broadcast(sizes), "min_count", "left").select(
        "label",
        F.col("min_count").cast("int").alias("min_count"),
        "n_tokens",
        "n_unknown",
        F.when(F.col("n_tokens") > 0, F.col("n_unknown") / F.col("n_tokens")).alias("unknown_share"),
        F.coalesce("vocab_size", F.lit(0)).cast("bigint").alias("vocab_size"),
    )


VOCAB_COVERAGE_SQL = f"""WITH {DOCUMENTS_CTE}, per_label AS (
  SELECT label, token, count(*) AS c FROM (SELECT label, unnest(tokens) AS token FROM tok) GROUP BY label, token
), label_tokens AS (
  SELECT label, sum(len(tokens))::BIGINT AS n_tokens FROM tok GROUP BY label
), mc AS (SELECT unnest([1, 2, 5, 20]) AS min_count)
SELECT lt.label, mc.min_count::INTEGER AS min_count, lt.n_tokens,
       coalesce((SELECT sum(p.c) FROM per_label p JOIN counts w ON w.token = p.token
                 WHERE p.label = lt.label AND w.n < mc.min_count), 0)::BIGINT AS n_unknown,
       CASE WHEN lt.n_tokens > 0 THEN
         coalesce((SELECT sum(p.c) FROM per_label p JOIN counts w ON w.token = p.token
                   WHERE p.label = lt.label AND w.n < mc.min_count), 0) / lt.n_tokens END AS unknown_share,
       (SELECT count(*) FROM counts WHERE n >= mc.min_count)::BIGINT AS vocab_size
FROM label_tokens lt CROSS JOIN mc"""


def save_vocab_roundtrip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build, store and reload the word vocabulary and label index of the corpus."""
    docs = labeled_tokens(spark, tables_dir)
    folder = out_dir or job_folder(spark, "vocab")
    save_vocab(build_vocab(docs, min_count=1), build_label_index(docs), folder)
    words, labels = load_vocab(spark, folder)
    return words.select(
        F.lit("word").alias("kind"), "token", F.col("token_id").alias("id"), "n"
    ).unionByName(
        labels.select(F.lit("label").alias("kind"), F.col("label").alias("token"), F.col("label_id").alias("id"), "n")
    )


SAVE_VOCAB_ROUNDTRIP_SQL = f"""WITH {DOCUMENTS_CTE}{_vocab_cte(1)}{LABELS_CTE}
SELECT 'word' AS kind, token, token_id AS id, n FROM vocab
UNION ALL
SELECT 'label' AS kind, label AS token, label_id AS id, n FROM label_index"""


# --- one-pass sketches --------------------------------------------------------

def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100, error: float = 0.001) -> DataFrame:
    """The k most frequent tokens from a frequent-items sketch whose count error is at most error * N."""
    import math

    tracked = max(10000, math.ceil(8 / error))
    tokens = labeled_tokens(spark, tables_dir).select(F.explode("tokens").alias("token"))
    top = tokens.agg(F.expr(f"approx_top_k(token, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("token"), F.col("t.count").cast("bigint").alias("n_est")
    )


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per label: exact document count and a HyperLogLog estimate of its distinct tokens."""
    docs = labeled_tokens(spark, tables_dir)
    n_docs = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    distinct = docs.select("label", F.explode("tokens").alias("token")).groupBy("label").agg(
        F.approx_count_distinct("token", rsd).alias("distinct_est")
    )
    return n_docs.join(distinct, "label", "left").select(
        "label", "n_docs", F.coalesce("distinct_est", F.lit(0)).cast("bigint").alias("distinct_est")
    )


def approx_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per label: document count and approximate 50th, 90th and 99th percentiles of token counts."""
    docs = labeled_tokens(spark, tables_dir).select("label", F.size("tokens").alias("k"))
    q = F.percentile_approx("k", [0.5, 0.9, 0.99], accuracy)
    return docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"), q.alias("q")).select(
        "label",
        "n_docs",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


# --- corpus hygiene --------------------------------------------------------------

def label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels grouped by their case- and blank-folded form, with document counts and shares.

    Shows spellings such as ``pos``, `` pos`` and ``Pos`` side by side before a
    label index treats them as distinct classes.
    """
    docs = labeled_texts(spark, tables_dir)
    counts = docs.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    folded = counts.withColumn("canonical", F.lower(F.trim(F.col("label"))))
    total = F.sum("n_docs").over(Window.partitionBy("canonical"))
    return folded.select(
        "canonical", "label", "n_docs", (F.col("n_docs") / total).alias("share_of_canonical")
    )


LABEL_VARIANTS_SQL = f"""WITH {DOCUMENTS_CTE}, c AS (
  SELECT label, count(*)::BIGINT AS n_docs FROM documents GROUP BY label
)
SELECT lower(trim(label)) AS canonical, label, n_docs,
       n_docs / sum(n_docs) OVER (PARTITION BY lower(trim(label))) AS share_of_canonical
FROM c"""


def conflicting_text_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts that occur on several lines with more than one distinct label."""
    docs = labeled_texts(spark, tables_dir)
    grouped = docs.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_set("label")).alias("labels"),
    )
    return grouped.filter(F.size("labels") > 1).select(
        "text", "n_lines", F.size("labels").cast("bigint").alias("n_labels"), "labels"
    )


CONFLICTING_TEXT_LABELS_SQL = f"""WITH {DOCUMENTS_CTE}
SELECT text, count(*)::BIGINT AS n_lines, count(DISTINCT label)::BIGINT AS n_labels,
       list_sort(list(DISTINCT label)) AS labels
FROM documents GROUP BY text HAVING count(DISTINCT label) > 1"""
