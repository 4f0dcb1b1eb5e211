"""Recover speaker roles in transcripts and render them as canonical turns.

Records are cut where a line starts with a speaker marker ("User:", "### Assistant",
"<|system|>").  A hidden Markov model over the pieces has the roles as states; it reads
each piece's marker, length, number of lines and question mark.  Its probabilities come
from counts over all rows whose role is known.  Viterbi's best path gives the roles.

A conversation may be of any length: all pieces are numbered in order and cut by number into
chunks, each summed up as a matrix of best scores between its first and last role; a pass
over these matrices fixes the roles at the chunks' ends, and the chunks are then decoded on
their own.  Only features are gathered; the texts meet their roles by number.

Defined results for odd rows: rows with a null conv_id are one conversation; null turns come
first; a null text is an empty piece; rows equal in place are ordered by text; roles the
model does not know are not learned from; an empty table gives an empty result; extra
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators.indexing import with_row_index
from sparkfold.session import ship_package

ROLES = ("system", "user", "assistant")
#: Speaker names that transcripts use for each role.
MARKERS = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "question", "q"),
    "assistant": ("assistant", "ai", "bot", "answer", "a"),
}
NAMES = "|".join(n for names in MARKERS.values() for n in names)
MARKER = rf"(?i)(?:[#*\s]*(?:{NAMES})[*\s]*:[*]*|#+[ ]*(?:{NAMES})[ ]*(?=\n|$)|<\|(?:{NAMES})\|>)[ ]*\n?"
#: Weight of the belief that a marker names the role it stands for, in counted rows.
MARKER_BELIEF = 1000.0
#: Most pieces that are gathered in one chunk, whatever their turn numbers are.
CHUNK_TURNS = 256
FEATURES = ("marker", "length", "lines", "question")


def cut_pieces(conversations: DataFrame) -> DataFrame:
    """One row per piece: conv_id, turn, piece, the text without its marker, and the features."""
    text = F.coalesce("text", F.lit(""))
    name = F.lower(F.regexp_extract(F.regexp_extract("_raw", f"^{MARKER}", 0), f"(?i)({NAMES})", 1))
    role = F.lit("none")
    for known, names in MARKERS.items():
        role = F.when(name.isin(*names), known).otherwise(role)
    pieces = conversations.select(
        "conv_id",
        F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.col("role").alias("given_role"),
        F.posexplode(F.split(text, rf"\n(?={MARKER})")).alias("piece", "_raw"),
    )
    body = F.regexp_replace("_raw", f"^{MARKER}", "")
    return (
        pieces.withColumns({"marker": role, "content": body})
        .withColumns(
            {
                "length": F.floor(F.log2(F.length("content") + 1)).cast("string"),
                "lines": F.floor(F.log2(F.size(F.split("content", "\n")))).cast("string"),
                "question": F.rtrim("content").endswith("?").cast("string"),
            }
        )
        .drop("_raw")
    )


class RoleModel:
    """Log probabilities of roles: at the start, from piece to piece, and of each feature's values."""

    def __init__(self, start: dict, steps: dict, emissions: dict):
        def logs(counts: dict, rows: list, columns: list) -> np.ndarray:
            table = np.array([[counts.get((r, c), 0) + 1.0 for c in columns] for r in rows])
            return np.log(table / table.sum(1, keepdims=True))

        self.start = logs({(0, r): n for r, n in start.items()}, [0], list(ROLES))[0]
        self.steps = logs(steps, list(ROLES), list(ROLES))
        self.emissions: dict[tuple[str, str], np.ndarray] = {}
        for feature in FEATURES:
            counts = {(r, v): n for (f, r, v), n in emissions.items() if f == feature}
            if feature == "marker":
                for role in ROLES:
                    counts[role, role] = counts.get((role, role), 0) + MARKER_BELIEF
            values = sorted({v for _, v in counts})
            table = logs(counts, list(ROLES), values)
            self.emissions |= {(feature, v): table[:, k] for k, v in enumerate(values)}

    def scores(self, features: list[dict]) -> np.ndarray:
        """Log probability of each piece's features under each role; unseen values tell nothing."""
        nothing = np.zeros(len(ROLES))
        return np.array([sum((self.emissions.get((f, row[f]), nothing) for f in FEATURES), nothing) for row in features])

    def transfer(self, scores: np.ndarray) -> np.ndarray:
        """Best score of a chunk from its first piece's role (row) to its last piece's (column)."""
        best = np.where(np.eye(len(ROLES), dtype=bool), scores[0], -np.inf)
        for row in scores[1:]:
            best = (best[:, :, None] + self.steps).max(1) + row
        return best

    def decode(self, scores: np.ndarray, first: int | None = None, last: int | None = None) -> list[int]:
        """Viterbi's best path, with its ends fixed where they are given."""
        best = self.start + scores[0]
        if first is not None:
            best = np.where(np.arange(len(ROLES)) == first, best, -np.inf)
        back = []
        for row in scores[1:]:
            paths = best[:, None] + self.steps
            back.append(paths.argmax(0))
            best = paths.max(0) + row
        path = [int(best.argmax()) if last is None else last]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]

    def chain(self, matrices: list[np.ndarray]) -> list[tuple[int, int]]:
        """First and last role of each chunk on the best path through all of them."""
        best, back = self.start[:, None] + matrices[0], []
        firsts = [best.argmax(0)]
        best = best.max(0)
        for matrix in matrices[1:]:
            entries = best[:, None] + self.steps
            back.append(entries.argmax(0))
            paths = entries.max(0)[:, None] + matrix
            firsts.append(paths.argmax(0))
            best = paths.max(0)
        last, ends = int(best.argmax()), []
        for k in range(len(matrices) - 1, -1, -1):
            first = int(firsts[k][last])
            ends.append((first, last))
            if k:
                last = int(back[k - 1][first])
        return ends[::-1]


def learn_roles(pieces: DataFrame) -> RoleModel:
    """Count features and role changes over all pieces whose role is known; only the counts are collected."""
    known = pieces.where(F.col("given_role").isin(*ROLES))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES]))
    emissions = known.select("given_role", values.alias("v")).groupBy("v.feature", "given_role", "v.value").count()
    turns = known.where("piece = 0").groupBy("conv_id", "turn").agg(F.min("given_role").alias("role"))
    later = turns.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("role").alias("next"))
    steps = turns.join(later, ["conv_id", "turn"]).groupBy("role", "next").count()
    start = turns.where("turn <= 0").groupBy("role").count()
    return RoleModel(
        dict(map(tuple, start.collect())),
        {(r[0], r[1]): r[2] for r in steps.collect()},
        {(r[0], r[1], r[2]): r[3] for r in emissions.collect()},
    )


def recover_roles(pieces: DataFrame, model: RoleModel, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """``conv_id, turn, piece, content, given_role, role`` with roles from the best path."""
    ship_package(pieces.sparkSession)
    place = ("turn", "piece", "content", "given_role")
    # The last key spreads equal rows over the range partitions; which of them comes first makes no difference.
    numbered = with_row_index(
        pieces.withColumn("_copy", F.monotonically_increasing_id()), ["conv_id", *place, *FEATURES, "_copy"], "number"
    )
    chunks = (
        numbered.groupBy("conv_id", F.floor(F.col("number") / chunk_turns).alias("chunk"))
        .agg(F.array_sort(F.collect_list(F.struct("number", *FEATURES))).alias("rows"))
        .checkpoint()
    )

    def sum_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            matrices = [model.transfer(model.scores(rows)).ravel().tolist() for rows in frame["rows"]]
            yield frame[["conv_id", "chunk"]].assign(matrix=matrices)

    def join_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ends = [
                [{"chunk": c["chunk"], "first": a, "last": b} for c, (a, b) in zip(chain, model.chain([np.reshape(c["matrix"], (3, 3)) for c in chain]))]
                for chain in frame["chain"]
            ]
            yield frame[["conv_id"]].assign(ends=ends)

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            roles = [
                [ROLES[k] for k in model.decode(model.scores(rows), first, last)]
                for rows, first, last in zip(frame["rows"], frame["first"], frame["last"])
            ]
            numbers = [row["number"] for rows in frame["rows"] for row in rows]
            yield pd.DataFrame({"number": numbers, "role": [role for path in roles for role in path]})

    conv = pieces.schema["conv_id"].dataType.simpleString()
    ends = (
        chunks.mapInPandas(sum_up, f"conv_id {conv}, chunk long, matrix array<double>")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(F.struct("chunk", "matrix"))).alias("chain"))
        .mapInPandas(join_up, f"conv_id {conv}, ends array<struct<chunk: long, first: int, last: int>>")
        .select(F.col("conv_id").alias("_conv"), F.inline("ends"))
        .withColumnRenamed("chunk", "_chunk")
    )
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))
    roles = (
        chunks.join(ends, same)
        .select("rows", "first", "last")
        .mapInPandas(decode, "number long, role string")
    )
    return numbered.join(roles, "number").select("conv_id", *place, "role")


def render_turn(role: Column, content: Column) -> Column:
    """The canonical form of a turn."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.btrim(content), F.lit("\n<|end|>\n"))


def format_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of ``conversations`` with the role recovered from its text and its canonical form."""
    pieces = cut_pieces(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
    roles = recover_roles(pieces, learn_roles(pieces))
    return roles.withColumn("rendered", render_turn(F.col("role"), F.col("content"))).drop("content")
