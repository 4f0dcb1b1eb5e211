"""Heuristic document quality rules, compiled from a threshold table into one projection.

Every metric is a column expression over the whole text, so the scan stays in the
JVM, needs no shuffle, and each document is judged on its own.

Defined results for odd rows: a null text has no words and fails; an empty table
gives an empty result; repeated rows are judged alike, row by row; extra columns
pass through unless they carry the name of a metric, which then replaces them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\n\u000b\u000c\r"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on was with as be by this are from at or an not you have "
    "der die das und ist von mit den zu für auf nicht ein eine im des dem sich als auch "
    "le la les et est dans des une un pour que qui sur pas du au par avec ce il "
    "el los las y en una por con para del se no es su al lo como más o"
).split()


@dataclass(frozen=True)
class Threshold:
    """A document passes when ``low <= metric <= high``; None leaves a side open."""

    metric: str
    low: float | None = None
    high: float | None = None


#: Length, symbol, stop-word and line limits.  Ratios are per word, line shares per non-blank line.
THRESHOLDS = (
    Threshold("mean_word_chars", low=2, high=15),
    Threshold("symbol_ratio", high=0.1),
    Threshold("shout_ratio", high=0.1),
    Threshold("stop_word_ratio", low=0.02),
    Threshold("dup_line_ratio", high=0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RATIOS = ("mean_word_chars", "symbol_ratio", "shout_ratio", "stop_word_ratio", "dup_line_ratio")


def _window_keys(words: Column, bits: Column) -> Column:
    """One long per three-word window, sorted: a hash above the window's start position."""
    keys = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.call_function(
            "shiftleft", F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)), bits
        )
        + i,
    )
    return F.when(F.size(words) >= 3, F.sort_array(keys)).otherwise(F.array().cast("array<bigint>"))


def _repeat_pairs(keys: Column, words: Column, bits: Column) -> Column:
    """Start positions of windows whose neighbour in the sorted keys holds the same three words."""
    mask = F.col("_mask")

    def same(x: Column, y: Column) -> Column:
        a, b = x.bitwiseAND(mask).cast("int"), y.bitwiseAND(mask).cast("int")
        return (
            (F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0)
            & (F.get(words, a) == F.get(words, b))
            & (F.get(words, a + 1) == F.get(words, b + 1))
            & (F.get(words, a + 2) == F.get(words, b + 2))
        )

    matches = F.filter(
        F.zip_with(
            F.slice(keys, 1, F.greatest(F.size(keys) - 1, F.lit(0))),
            F.slice(keys, 2, F.greatest(F.size(keys) - 1, F.lit(0))),
            lambda x, y: F.when(
                same(x, y), F.array(x.bitwiseAND(mask).cast("int"), y.bitwiseAND(mask).cast("int"))
            ),
        ),
        lambda pair: pair.isNotNull(),
    )
    return F.sort_array(F.flatten(matches))


def _covered(starts: Column) -> Column:
    """Words covered by the three-word windows at ``starts`` (ascending, possibly repeated)."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda acc, p: F.struct(
            (p + 3).alias("end"), (acc["total"] + p + 3 - F.greatest(p, acc["end"])).alias("total")
        ),
        lambda acc: acc["total"],
    ).cast("long")


def quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts and ratios that the thresholds speak of."""
    text = F.coalesce(F.col("text"), F.lit(""))
    words, lines = F.col("_words"), F.col("_lines")
    counted = docs.withColumns(
        {
            "_words": F.array_remove(F.split(text, BLANKS), ""),
            "_lines": F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(BLANK_CHARS)) != ""),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "_shouts": F.regexp_count(text, F.lit("!")).cast("long"),
        }
    ).withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
            "_bits": F.ceil(F.log2(F.size(words) + 1)).cast("int"),
            "_stops": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))),
            "_n_lines": F.size(lines),
        }
    )
    # Windows that occur more than once: equal ones meet as neighbours after one sort of longs.
    counted = (
        counted.withColumns(
            {
                "_keys": _window_keys(words, F.col("_bits")),
                "_mask": F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1,
            }
        )
        .withColumn("_starts", _repeat_pairs(F.col("_keys"), words, F.col("_bits")))
        .withColumn("n_repeat_words", _covered(F.col("_starts")))
    )
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    return counted.withColumns(
        {
            "mean_word_chars": F.col("word_chars") / per_word,
            "symbol_ratio": F.col("n_symbols") / per_word,
            "shout_ratio": F.col("_shouts") / per_word,
            "stop_word_ratio": F.col("_stops") / per_word,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("_n_lines"), F.lit(1)),
        }
    ).drop("_words", "_lines", "_shouts", "_stops", "_n_lines", "_bits", "_keys", "_mask", "_starts")


def failed_rules(thresholds: tuple[Threshold, ...]) -> Column:
    """Compile a threshold table into an array of the metrics whose limits a row breaks."""
    broken = []
    for t in thresholds:
        value, out = F.col(t.metric), F.lit(False)
        if t.low is not None:
            out = out | (value < t.low)
        if t.high is not None:
            out = out | (value > t.high)
        broken.append(F.when(out, F.lit(t.metric)))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")


def judge_quality(docs: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Add metrics, ``base_failed`` (too short or repetitive), ``failed_rules`` and ``kept``."""
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return (
        quality_metrics(docs)
        .withColumns({"base_failed": base_failed, "failed_rules": failed_rules(thresholds)})
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns and nothing else."""
    judged = judge_quality(docs.select(F.struct(*docs.columns).alias("_row"), "text"))
    # The optimizer would move the filter below the metrics and compute them again for every word.
    # It leaves filters above a column that depends on the row's place.
    placed = judged.withColumn("_place", F.monotonically_increasing_id())
    return placed.where("kept AND _place >= 0").select("_row.*")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document: counts, ratios, broken rules and the verdict."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(docs).select(
        "doc_id", *_COUNTS, "base_failed", "kept", *_RATIOS, "failed_rules"
    )
