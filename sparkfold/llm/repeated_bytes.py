"""Remove byte strings of 100 or more bytes that occur earlier in the corpus.

Two equal 100-byte strings hold the same lowest-hashed 32-byte string at the same place.
These anchors cut each text into short runs of windows, and only runs with equal anchors
can share a window.  Whole runs that equal an earlier run are covered at once.  Runs that
share an anchor but differ go, block by block, through a Burrows-Wheeler transform:
breadth-first backward extension finds the common prefixes of neighbouring suffixes by
increasing length and stops at 100, so that what is left unmarked are the groups of
windows equal over at least 100 bytes.

Blocks hold about a megabyte whatever the corpus's size.  Anchors shared by very many
different runs are dealt out again by each window's own hash, so no group has to fit one
task.

Defined results for odd rows: a null text has no bytes; texts under 100 bytes stay as they
are; of equal texts the one with the smallest doc_id stays; rows without a doc_id come
first; rows that share a doc_id but not their text are documents of their own, in the order
of a hash; of rows equal in both, one stays and the others are its copies; very long texts
are compared whole; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.llm.distinct import row_hashes
from sparkfold.session import checkpoint_dir, ship_package

LENGTH = 100
ANCHOR = 32
SLICE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 20
#: Different runs with one anchor beyond which they are dealt out by window.
HOT_RUNS = 20_000
#: Low bits of a run's ``place`` that hold its number of windows; the rest is its first window.
COUNT_BITS = 21

_POSITION = np.uint64((1 << 22) - 1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


_POWERS, _INVERSES = _powers(_BASE, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) ^ (x >> np.uint64(32))


class _Hashes:
    """Hashes of any substring of a slice, from running sums."""

    def __init__(self, data: np.ndarray):
        values = _BYTE_VALUES[data] * _POWERS[: len(data)]
        self.sums = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * _INVERSES[starts])


def window_runs(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 100-byte windows with one anchor: first window, number of windows, anchor hash, run hash."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hashes = _Hashes(data)
    grams = hashes.of(np.arange(len(data) - ANCHOR + 1), ANCHOR)
    lowest = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    width, span = 1, LENGTH - ANCHOR + 1
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[:n], lowest[span - width : span - width + n])
    anchors = (lowest & _POSITION).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    counts = np.diff(np.r_[starts, n])
    return starts, counts, grams[anchors[starts]], hashes.of(starts, counts + LENGTH - 1) ^ counts.astype(np.uint64)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            data = np.frombuffer((text.as_py() or "").encode("utf-8", "replace"), np.uint8)
            for at in range(0, max(0, len(data) - LENGTH + 1), SLICE_BYTES):
                starts, counts, anchors, runs = window_runs(data[at : at + SLICE_BYTES + LENGTH - 1])
                owner = np.full(len(starts), doc), np.full(len(starts), row)
                columns = [anchors.view(np.int64), runs.view(np.int64), *owner, starts + at << COUNT_BITS | counts]
                yield pa.record_batch(columns, ["anchor", "run", "id", "row", "place"])


RUNS = "anchor long, run long, id long, row long, place long"


def _batches_by(batches: Iterator[pa.RecordBatch], least_rows: int) -> Iterator[pa.Table]:
    """Regroup a stream sorted by its first column so that no value is cut in two, unless it is huge."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(0).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut)
            held, rows = table.slice(cut).to_batches(), len(table) - cut
    if rows:
        yield pa.Table.from_batches(held)


def _first_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over runs sorted by anchor, run and place: mark copies, and first runs whose anchor has other runs.

    Rows stored twice bring the same place twice, which counts once.  Only one row is carried from
    batch to batch, so a run with millions of copies streams through.
    """
    last = None
    for batch in itertools.chain(batches, [None]):
        rows = None
        if batch is not None:
            rows = np.stack([c.to_numpy() for c in batch.columns], 1)
            before = np.concatenate([~rows[:1] if last is None else last, rows[:-1]])[: len(rows)]
            rows = rows[(rows != before).any(1)]
            if not len(rows):
                continue
        parts = [r for r in (last, rows) if r is not None]
        if not parts:
            return
        block = np.concatenate(parts)
        same_anchor = np.r_[False, block[1:, 0] == block[:-1, 0]]
        copy = same_anchor & np.r_[False, block[1:, 1] == block[:-1, 1]]
        if last is not None:
            same_anchor[0], copy[0] = carried
        group = np.cumsum(~same_anchor)
        several = np.bincount(group, ~copy)[group] > 1
        # Groups cut by the batch's edges may have other runs outside it and are always examined.
        contested = ~copy & (several | (group == group[-1]) | (group == group[0]))
        end = len(block) if rows is None else len(block) - 1
        out = np.flatnonzero((copy | contested)[:end])
        columns = [*block[out].T, copy[out]]
        yield pa.record_batch([pa.array(np.ascontiguousarray(c)) for c in columns], [*"abcde", "copy"])
        last, carried = block[-1:], (same_anchor[-1], copy[-1])


def _sorted_by(df: DataFrame, key: str, *more: str) -> DataFrame:
    return df.repartition(key).sortWithinPartitions(key, *more)


def _marked_runs(runs: DataFrame) -> DataFrame:
    return _sorted_by(runs, "anchor", "run", "id", "row", "place").mapInArrow(_first_of_each, f"{RUNS}, copy boolean")


def _suffix_order(data: np.ndarray) -> np.ndarray:
    """Rotations of ``data`` sorted by at least their first 100 bytes, by prefix doubling."""
    key = np.zeros(len(data), np.int64)
    for k in range(7):
        key = key << 8 | np.roll(data, -k)
    width = 7
    while True:
        order = np.argsort(key, kind="stable")
        if width >= LENGTH:
            return order
        ranks = np.empty(len(data), np.int64)
        ranks[order] = np.cumsum(np.r_[0, key[order][1:] != key[order][:-1]])
        key = ranks << 32 | np.roll(ranks, -width)
        width *= 2


class _WaveletMatrix:
    """Splits intervals of a byte sequence by symbol, all at once."""

    def __init__(self, symbols: np.ndarray):
        self.ones, self.zeros = [], []
        for bit in range(7, -1, -1):
            bits = symbols >> bit & 1
            self.ones.append(np.r_[0, np.cumsum(bits, dtype=np.int64)])
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        # Blocks of equal symbols lie in bit-reversed order; these shifts put them in order.
        self.place = np.r_[np.argsort(np.argsort(symbols, kind="stable"), kind="stable"), 0]

    def extend(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval and each symbol in it, the interval of that symbol put in front."""
        for ones, zeros in zip(self.ones, self.zeros):
            a, b = ones[low], ones[high]
            low, high = np.r_[low - a, zeros + a], np.r_[high - b, zeros + b]
            some = low < high
            low, high = low[some], high[some]
        return self.place[low], self.place[high - 1] + 1


def equal_windows(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``data`` in order, and the number of their group equal over 100 bytes."""
    order = _suffix_order(data)
    matrix = _WaveletMatrix(data[order - 1])
    differs = np.zeros(len(data) + 1, bool)  # at i: suffixes i - 1 and i differ within the length reached
    low, high = np.array([0]), np.array([len(data)])
    for _ in range(LENGTH):
        low, high = matrix.extend(low, high)
        new = ~differs[high]
        low, high = low[new], high[new]
        differs[high] = True
        if not len(high):
            break
    return order, np.cumsum(differs[:-1])


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over runs with their bytes, sorted by anchor: windows that an earlier place also has."""
    for table in _batches_by(batches, BLOCK_BYTES // 128):
        docs, rows, at = (table.column(c).to_numpy() for c in ("id", "row", "at"))
        texts = table.column("bytes").to_pylist()
        lengths = np.array([len(t) + 1 for t in texts])
        data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8).astype(np.int64)  # no UTF-8 text has 0xff
        owner = np.repeat(np.arange(len(texts)), lengths)
        offset = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        order, group = equal_windows(data)
        whole = offset[order] + LENGTH < lengths[owner[order]]
        order, group = order[whole], group[whole]
        shared = np.bincount(group)[group] > 1
        order, group = order[shared], group[shared]
        doc, row, place = docs[owner[order]], rows[owner[order]], at[owner[order]] + offset[order]
        by_place = np.lexsort((place, row, doc, group))
        later = by_place[1:][group[by_place][1:] == group[by_place][:-1]]
        later = later[np.lexsort((place[later], row[later], doc[later]))]
        doc, row, place = doc[later], row[later], place[later]
        apart = (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]) | (place[1:] > place[:-1] + 1)
        starts = np.flatnonzero(np.r_[True, apart][: len(doc)])
        ends = np.r_[starts[1:], len(doc)] - 1
        columns = [doc[starts], row[starts], place[starts], place[ends[: len(starts)]] + LENGTH]
        yield pa.record_batch(columns, ["id", "row", "start", "end"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the bytes of each document's runs."""
    for batch in batches:
        for doc, row, text, runs in zip(*(batch.column(k) for k in range(4))):
            data, runs = text.as_py().encode("utf-8", "replace"), runs.values.flatten()
            anchor, place = (r.to_numpy() for r in runs)
            at, windows = place >> COUNT_BITS, place & (1 << COUNT_BITS) - 1
            pieces = [data[a : a + w + LENGTH - 1] for a, w in zip(at.tolist(), windows.tolist())]
            owner = np.full(len(at), doc.as_py()), np.full(len(at), row.as_py())
            yield pa.record_batch([anchor, *owner, at, pa.array(pieces, pa.binary())], ["anchor", "id", "row", "at", "bytes"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deal runs out as single windows, keyed by two hashes of their bytes."""
    for batch in batches:
        for doc, row, at, text in zip(*(batch.column(k).to_pylist() for k in range(1, 5))):
            data = np.frombuffer(text, np.uint8)
            starts = np.arange(len(data) - LENGTH + 1)
            hashes = _Hashes(data).of(starts, LENGTH), _Hashes(data[::-1]).of(starts[::-1], LENGTH)
            owner = np.full(len(starts), doc), np.full(len(starts), row)
            columns = [*(h.view(np.int64) for h in hashes), *owner, starts + at << COUNT_BITS | 1]
            yield pa.record_batch(columns, ["anchor", "run", "id", "row", "place"])


def _keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with the key of each document: ``id`` (never null) and ``row``, a hash of id and text."""
    row = row_hashes(["doc_id", "text"])["_hash1"]
    return docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), row.alias("row"))


def _with_copy_numbers(texts: DataFrame) -> DataFrame:
    """Add ``copy``, the number of a row among those equal in id and text."""
    return texts.withColumn("copy", F.row_number().over(Window.partitionBy("id", "row").orderBy("row")))


def repeated_spans(texts: DataFrame, hot_runs: int = HOT_RUNS) -> DataFrame:
    """Spans ``id, row, start, end`` (bytes) whose every byte lies in a string that starts earlier, too."""
    ship_package(texts.sparkSession)
    checkpoint_dir(texts.sparkSession)
    texts = texts.select("id", "row", "text")
    marked = _marked_runs(texts.mapInArrow(_runs, RUNS)).checkpoint()
    first = marked.where("not copy")
    start = F.shiftright("place", COUNT_BITS)
    end = start + F.col("place").bitwiseAND((1 << COUNT_BITS) - 1) + LENGTH - 1
    spans = lambda df: df.where("copy").select("id", "row", start.alias("start"), end.alias("end"))
    wanted = first.groupBy("id", "row").agg(F.collect_list(F.struct("anchor", "place")).alias("runs"))
    single_rows = _with_copy_numbers(texts.join(wanted, ["id", "row"])).where("copy = 1").drop("copy")
    pieces = single_rows.mapInArrow(_cut_out, "anchor long, id long, row long, at long, bytes binary").checkpoint()
    hot = first.groupBy("anchor").count().where(F.col("count") > hot_runs).select("anchor")
    usual = _sorted_by(pieces.join(hot, "anchor", "left_anti"), "anchor")
    single = pieces.join(hot, "anchor", "left_semi").mapInArrow(_single_windows, RUNS)
    return (
        spans(marked)
        .unionAll(usual.mapInArrow(_later_windows, "id long, row long, start long, end long"))
        .unionAll(spans(_marked_runs(single)))
    )


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, spans, copy in zip(*(batch.column(k) for k in range(1, 4))):
            data = (text.as_py() or "").encode("utf-8", "replace")
            merged: list[list[int]] = [[0, len(data)]] if copy.as_py() > 1 and len(data) >= LENGTH else []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            edges = [0, *itertools.chain(*merged), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((len(data), len(data) - len(kept), merged, kept))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()))]
        if out:
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, hot_runs: int = HOT_RUNS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, spans`` (removed runs) and ``kept`` (remaining bytes) of every document."""
    texts = _keyed_texts(docs)
    spans = repeated_spans(texts, hot_runs).distinct()
    by_doc = spans.groupBy("id", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (
        _with_copy_numbers(texts)
        .join(by_doc, ["id", "row"], "left")
        .select("doc_id", "text", "spans", "copy")
        .mapInArrow(_without_spans, "doc_id long, n_bytes long, n_removed long, spans array<array<long>>, kept binary")
    )


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was removed from every document, and a digest of what remains."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
