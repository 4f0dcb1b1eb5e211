"""Mix sources to target weights by entropy balancing.

Each source gets a token target from its weight.  Within a source, document rates stay
as close to one as the target allows in relative entropy: the convex dual has one
multiplier per source, found by safeguarded Newton steps over a histogram of document
sizes, and a document's rate is one tilted exponentially by its size.  The tilt is
bounded: no rate passes ``MAX_COPIES`` or falls below half of the source's own ratio of
target to size, so long documents of a reduced source stay represented.  Rates become
whole copies by carrying each rounding error on to the next smaller document.

All of it is DataFrame work: one scan counts words, the Newton steps read one row per
distinct (source, size), and rounding works on hashed groups of about a thousand
documents, so that no source has to fit one task.

Defined results for odd rows: a null source is a source of its own and comes last; null
and blank texts have size 0 and take nothing; equal rows, and rows that share a doc_id or
have none, are separate documents; an
empty table gives an empty result; extra columns are ignored by ``balance``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.distinct import distinct_rows, row_hashes
from sparkfold.session import checkpoint_dir

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2
GROUP_ROWS = 1000
NEWTON_STEPS = 60
#: Relative miss of a source's target at which its tilt is settled.
TOLERANCE = 1e-5


def source_targets(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """One row per source: number, documents, size and target.

    Weights repeat over the sources in code point order.  A target stops at
    ``MAX_COPIES`` times its source's size; what is left over goes to the others by
    weight.  With sources sorted by cap per weight, the level at which all others
    share is found in one pass.
    """
    sources = sized.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_cap = Window.orderBy("full_at", "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    cap = MAX_COPIES * F.col("source_size").cast("double")
    ranked = (
        sources.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", weight)
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("total", total_share * F.sum("source_size").over(everything))
        .withColumn("above", F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("sharing", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("total") - F.col("above")) / F.col("sharing"))
    )
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "number", "level"))).over(everything)
    shared = F.coalesce(level["level"], F.lit(float("inf"))) * F.col("weight")
    return ranked.withColumn("target", F.least(cap, shared)).select(
        "source", "number", "documents", "source_size", "target"
    )


def _rate(size: Column, tilt: Column, ratio: Column) -> tuple[Column, Column]:
    """A document's rate and its slope over the tilt; the rate is 1 at tilt 0."""
    low = F.least(ratio, F.lit(1.0)) / 2
    odds = F.exp(F.greatest(F.lit(-500.0), F.least(F.lit(500.0), tilt * size))) * (1 - low) / (MAX_COPIES - 1)
    share = odds / (1 + odds)
    full = ratio >= MAX_COPIES
    return (
        F.when(full, F.lit(float(MAX_COPIES))).otherwise(low + (MAX_COPIES - low) * share),
        F.when(full, F.lit(0.0)).otherwise((MAX_COPIES - low) * share * (1 - share) * size),
    )


def balance_tilts(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``tilt`` per unit of relative size, by Newton steps on the dual."""
    histogram = sized.groupBy("number", "size").agg(F.count("*").alias("documents")).where("size > 0").checkpoint()
    state = targets.select(
        "number",
        "target",
        (F.col("target") / F.greatest("source_size", F.lit(1))).alias("ratio"),
        (F.greatest("source_size", F.lit(1)) / F.col("documents")).alias("mean"),
        F.lit(0.0).alias("tilt"),
        F.lit(-1e6).alias("low"),
        F.lit(1e6).alias("high"),
        F.lit(float("inf")).alias("miss"),
    ).checkpoint()
    for _ in range(NEWTON_STEPS):
        relative = F.col("size") / F.col("mean")
        rate, slope = _rate(relative, F.col("tilt"), F.col("ratio"))
        words = F.col("h.documents") * F.col("size")
        sums = (
            histogram.alias("h")
            .join(state, "number")
            .groupBy("number")
            .agg(F.sum(words * rate).alias("taken"), F.sum(words * slope).alias("slope"))
        )
        over = F.col("taken") > F.col("target")
        step = F.col("tilt") - F.try_divide(F.col("taken") - F.col("target"), F.col("slope"))
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        state = (
            state.join(sums, "number", "left")
            .withColumn("miss", F.coalesce(F.abs(F.col("taken") - F.col("target")) / F.greatest("target", F.lit(1.0)), F.lit(0.0)))
            .withColumns({"low": low, "high": high, "step": step})
            .withColumn(
                "tilt",
                F.when(F.col("miss") < TOLERANCE, F.col("tilt"))
                .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                .otherwise((F.col("low") + F.col("high")) / 2),
            )
            .drop("taken", "slope", "step")
            .checkpoint()
        )
        if (state.agg(F.max("miss")).first()[0] or 0.0) < TOLERANCE:
            break
    # Sums of doubles differ in their last bits from run to run; rounded tilts agree.
    return state.select("number", "ratio", "mean", F.round("tilt", 7).alias("tilt"))


def _whole_copies(group: Column) -> Column:
    """Copies for an array of (size, doc, rate), largest first, carrying the rounding error on."""
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<int>").alias("copies"))

    def give(acc: Column, doc: Column) -> Column:
        wish = doc["rate"] + acc["owed"] / F.greatest(doc["size"], F.lit(1))
        copies = F.greatest(F.lit(0), F.least(F.lit(MAX_COPIES), F.round(wish).cast("int")))
        return F.struct(
            (acc["owed"] + (doc["rate"] - copies) * doc["size"]).alias("owed"),
            F.array_append(acc["copies"], copies).alias("copies"),
        )

    return F.aggregate(group, start, give, lambda acc: acc["copies"])


def balance(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """``doc_id, size, source_size, target, rate, copies`` and ``keep`` for every document."""
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("_spread"),
        *keep,
    ).checkpoint()
    targets = source_targets(sized, weights, total_share).checkpoint()
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop("source")
    tilts = balance_tilts(numbered, targets)
    rate, _ = _rate(F.col("size") / F.col("mean"), F.col("tilt"), F.col("ratio"))
    groups = F.ceil(F.col("documents") / GROUP_ROWS).cast("long")
    rated = numbered.join(tilts, "number").select(
        "number",
        F.pmod("_spread", groups).alias("group"),
        F.struct("size", "doc_id", F.round(rate, 6).alias("rate"), "source_size", "target", *keep).alias("doc"),
    )
    return (
        rated.groupBy("number", "group")
        .agg(F.sort_array(F.collect_list("doc"), asc=False).alias("docs"))
        .withColumn("copies", _whole_copies(F.col("docs")))
        .select(F.inline(F.arrays_zip("docs", "copies")))
        .select("docs.*", "copies")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """The mixed corpus: each document as often as its copies say; equal rows add up their copies."""
    hashes = row_hashes(docs.columns)
    balanced = balance(docs.withColumns(hashes), weights, total_share, tuple(hashes))
    copies = balanced.groupBy(*hashes).agg(F.sum("copies").alias("_copies")).where("_copies > 0")
    return (
        distinct_rows(docs)
        .join(copies, list(hashes))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .select(docs.columns)
    )


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, beside its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return balance(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "rate", "copies"
    )
