"""Pack tokenised documents into as few training sequences of fixed length as possible.

Documents become pieces of at most ``capacity`` tokens.  Lengths are whole numbers up to
the capacity, so their histogram is small whatever the corpus, and the packing is solved
on it by linear grouping: pieces above a bound are sorted into groups of equal size, each
rounded up to its longest; the number of sequences of each configuration of these few
sizes comes from a linear program; actual pieces take the places of all rounded ones but
a configuration's smallest; and the rest, all short pieces included, goes where it fits best.  The resulting plan says
which numbers of which length share a sequence, so pieces only have to be numbered within
their length.  Texts are never shuffled.

Defined results for odd rows: a null text counts as empty and gives the end token alone;
repeated rows are packed each; ids may be null or repeat; an empty table gives an empty
result.  ``encode_pieces`` drops all columns but ``doc_id``.  ``pack`` keeps all columns,
``sequence_id`` and ``offset`` replaced; a piece whose length is null, below one or over
the capacity gets null for both.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfold.session import checkpoint_dir, ship_package

TOKENIZER_FILE = "word_bpe_49k.json"
#: Tokens of a training sequence.
CAPACITY = 2048
#: The token that ends every document.
END_TOKEN = 0
#: Groups of equal size that long pieces are rounded up in.
GROUPS = 50
#: Pieces of up to this share of a sequence are not grouped but fill what is left; the best share is used.
SHORT = (1 / 3, 1 / 2, 1 / 5)
#: Words a worker remembers before it starts anew.
CACHE_WORDS = 800_000
#: Characters of text that are split into words at a time.
SLICE_CHARS = 2_000_000

PIECES = "doc_id long, piece int, start long, length long, ids binary"
#: Words and marks of a lower-cased Latin-1 text.
LATIN_WORDS = re.compile(
    r"'(?:[stmd]|re|ve|ll)|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\t-\r \x85\xa0a-zªµºß-öø-ÿ0-9²³¹¼-¾]+"
)


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(rest)}


class WordEncoder:
    """Token ids of texts, each word of a Latin-1 text looked up or encoded once."""

    def __init__(self, description: str):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known, new = {}, words
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        for word in new:
            spelled = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(letters)
            self.known[word] = array("I", [t.id for t in tokenize(spelled)]).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        words = [LATIN_WORDS.findall(t.lower()) if self._is_plain(t) else None for t in texts]
        self._learn(set().union(*(w for w in words if w)))
        find = self.known.__getitem__
        return [self._encode_whole(t) if w is None else b"".join(map(find, w)) for t, w in zip(texts, words)]

    def _is_plain(self, text: str) -> bool:
        """Whether a text holds Latin-1 characters only and no special token."""
        try:
            return not any(s in text for s in self.special) and (text.isascii() or text.encode("latin-1") is not None)
        except UnicodeEncodeError:
            return False

    def _encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


@functools.lru_cache(maxsize=1)
def _encoder(description: str) -> WordEncoder:
    """One per Python worker, kept from task to task."""
    return WordEncoder(description)


def encode_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """Every document's ids and the end token, cut into pieces: ``doc_id, piece, start, length, ids``."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(spark.read.text(tokenizer_path, wholetext=True).first()[0])
    end = array("I", [end_token]).tobytes()
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    names = ["doc_id", "piece", "start", "length", "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for ids, texts in _slices(*batch.columns):
                rows = []
                for doc_id, packed in zip(ids, encoder.encode(texts)):
                    packed += end
                    for piece, at in enumerate(range(0, len(packed), 4 * capacity)):
                        part = packed[at : at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, part))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


def _slices(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[list, list[str]]]:
    """Rows in groups of about ``SLICE_CHARS`` characters."""
    rows, part, chars = [], [], 0
    for doc_id, text in zip(ids.to_pylist(), texts):
        rows.append(doc_id)
        part.append(text.as_py() or "")
        chars += len(part[-1])
        if chars >= SLICE_CHARS:
            yield rows, part
            rows, part, chars = [], [], 0
    if rows:
        yield rows, part


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Solve the cutting-stock program: columns of copies of each size, and how often each column is used.

    Starts with sequences of one size each and brings in the configuration that the
    current prices value most, until none is worth more than a sequence.
    """
    n = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    room = np.arange(capacity + 1)[:, None] - sizes
    fits, room = room >= 0, np.maximum(room, 0)
    for _ in range(50 * n):
        inverse = np.linalg.inv(columns)
        used, price = inverse @ demand, inverse.sum(axis=0)
        # The best value of each room with one more piece in every step.
        value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        while True:
            offers = np.where(fits, value[room] + price, 0)
            choice = offers.argmax(axis=1)
            better = offers[np.arange(capacity + 1), choice]
            if (better <= value + 1e-12).all():
                break
            last = np.where(better > value + 1e-12, choice, last)
            value = np.maximum(value, better)
        if value[capacity] <= 1 + 1e-6:
            break
        column, left = np.zeros(n), capacity
        while last[left] >= 0 and fits[left, last[left]]:
            column[last[left]] += 1
            left -= sizes[last[left]]
        change = inverse @ column
        grows = change > 1e-9
        ratio = np.where(grows, used / np.where(grows, change, 1), np.inf)
        columns[:, ratio.argmin()] = column
    return columns, np.linalg.solve(columns, demand)


class Run:
    """Sequences filled alike: each holds the same lengths at the same offsets."""

    def __init__(self, count: int, free: int, contents: tuple = ()):
        self.count, self.free, self.contents = count, free, contents

    def split(self, count: int) -> Run:
        """Cut off all but the first ``count`` sequences."""
        rest = tuple((length, first + count * copies, copies, at) for length, first, copies, at in self.contents)
        rest = Run(self.count - count, self.free, rest)
        self.count = count
        return rest

    def add(self, length: int, first: int, copies: int, capacity: int) -> None:
        self.contents += ((length, first, copies, capacity - self.free),)
        self.free -= copies * length


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> np.ndarray:
    """Rows ``length, first, copies, offset, sequence``: from number ``first`` of this length on,
    each sequence from ``sequence`` on holds so many copies from this offset on."""
    least = -(-sum(length * n for length, n in counts.items()) // capacity)
    best: list[Run] = []
    for short in SHORT:
        runs = _fill(counts, capacity, groups, short)
        if not best or sum(r.count for r in runs) < sum(r.count for r in best):
            best = runs
        if sum(r.count for r in best) == least:
            break
    rows, sequence = [], 0
    for run in best:
        rows += [(*content, sequence) for content in run.contents]
        sequence += run.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _fill(counts: dict[int, int], capacity: int, groups: int, short: float) -> list[Run]:
    """Fill sequences by configurations of grouped lengths, then by best fit."""
    lengths = sorted(counts, reverse=True)
    left = {x: [(0, counts[x])] for x in lengths}
    runs: list[Run] = []
    long = [x for x in lengths if x > short * capacity]
    total = sum(counts[x] for x in long)
    if total:
        # Groups of equal size in order of length; one length may lie in several.
        ends = np.unique(np.linspace(0, total, min(groups, total) + 1).round().astype(np.int64))
        before = np.cumsum([0, *(counts[x] for x in long)])
        sizes = np.array(long)[np.searchsorted(before, ends[:-1], "right") - 1]
        sizes, which = np.unique(sizes, return_inverse=True)
        demand = np.bincount(which, np.diff(ends))
        columns, used = configurations(sizes, demand, capacity)
        # The actual pieces of each rounded size, longest first.
        supply = {s: [] for s in sizes.tolist()}
        for i, x in enumerate(long):
            for s, a, b in zip(sizes[which].tolist(), ends[:-1].tolist(), ends[1:].tolist()):
                a, b = max(a, int(before[i])), min(b, int(before[i + 1]))
                if a < b:
                    supply[s].append([x, a - int(before[i]), b - a])
        left |= {x: [] for x in long}
        for column, times in zip(columns.T, np.floor(used + 1e-6).astype(np.int64).tolist()):
            if times <= 0:
                continue
            same = [Run(times, capacity)]
            parts = np.repeat(sizes, column.astype(np.int64))[::-1].tolist()
            for size in parts[: max(1, len(parts) - 1)]:
                same = _deal(same, supply[size], capacity)
            runs += same
        for parts in supply.values():
            for x, first, count in parts:
                left[x].append((first, count))
    by_free: dict[int, list[Run]] = {}
    for run in runs:
        by_free.setdefault(run.free, []).append(run)
    for x in lengths:
        for first, count in left[x]:
            _fit(by_free, x, first, count, capacity)
    return [run for same in by_free.values() for run in same]


def _deal(runs: list[Run], supply: list[list[int]], capacity: int) -> list[Run]:
    """Give every sequence one piece of the supply while it lasts."""
    done, waiting = [], runs[::-1]
    while waiting:
        run = waiting.pop()
        if supply:
            length, first, count = supply[0]
            if count < run.count:
                waiting.append(run.split(count))
            run.add(length, first, 1, capacity)
            supply[0] = [length, first + run.count, count - run.count]
            if not supply[0][2]:
                supply.pop(0)
        done.append(run)
    return done


def _fit(by_free: dict[int, list[Run]], length: int, first: int, count: int, capacity: int) -> None:
    """Put pieces of one length where least room is left, in new sequences if need be."""
    while count:
        free = min((f for f, runs in by_free.items() if f >= length and runs), default=None)
        if free is None:
            copies = capacity // length
            run = Run(max(1, count // copies), capacity)
        else:
            copies, run = free // length, by_free[free].pop()
        copies = min(copies, count)
        if run.count * copies > count:
            by_free[run.free].append(run.split(count // copies))
        run.add(length, first, copies, capacity)
        by_free.setdefault(run.free, []).append(run)
        first, count = first + run.count * copies, count - run.count * copies


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length``."""
    spark = pieces.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    fits = F.col("length").between(1, capacity)
    rows = pieces.select(
        F.struct(*kept).alias("row"), F.when(fits, F.col("length")).cast("int").alias("size"), F.spark_partition_id().alias("part")
    ).checkpoint()
    # Pieces are numbered within their length: by part of the table, and inside each part.
    counts = rows.where("size IS NOT NULL").groupBy("size", "part").count()
    histogram = {r.size: r.n for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    shared = spark.sparkContext.broadcast(plan_sequences(histogram, capacity))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("size", "part").orderBy(F.lit(0))) - 1
    numbered = rows.withColumn("nth", inside).join(starts, ["size", "part"], "left")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = plan[:, 0] << 44 | plan[:, 1]
        for batch in batches:
            row, size, nth = batch.columns
            known = size.is_valid().to_numpy(zero_copy_only=False)
            size, nth = (c.fill_null(0).to_numpy().astype(np.int64) for c in (size, nth))
            at = np.maximum(np.searchsorted(keys, size << 44 | nth, "right") - 1, 0)
            if len(plan):
                _, first, copies, offset, sequence = plan[at].T
                sequence, offset = sequence + (nth - first) // copies, offset + (nth - first) % copies * size
            else:
                sequence = offset = size
            yield pa.record_batch(
                [row, pa.array(sequence, mask=~known), pa.array(offset, mask=~known)], ["row", "sequence_id", "offset"]
            )

    ready = numbered.select("row", "size", (F.col("before") + F.col("nth")).alias("nth"))
    schema = ready.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    for field in schema.fields:
        field.nullable = True
    return ready.mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def default_tokenizer() -> str:
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 2048 tokens, with a checksum of their ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = encode_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)
