"""Near-duplicate documents by SimHash, matched through Golay-code keys.

A document's 64-bit fingerprint takes, bit by bit, the majority of its shingles'
hashes.  Fingerprints with at most four differing bits are linked.  To find them
without comparing all pairs, a fingerprint is cut into three segments.  If one
segment is free of errors, its value is a key.  Otherwise two segments hold one error
each: every 23-bit word lies near codewords of the perfect Golay code, and two words
one bit apart always share one of the one to six codewords within distance four, so
the codeword indices of two segments form a key.  Candidates that share a key are
verified bit by bit, and links are joined into components.

Exact copies collapse before keys are made.  A key's fingerprints are linked as a
forest, not as all pairs, so a large family of copies gives as many rows as it has
members.

Defined results for odd rows: null, empty and blank texts have fingerprint zero and
are linked like any other; texts shorter than a shingle hash as one sequence; an empty
table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.components import connected_components
from sparkfold.llm.distinct import distinct_rows, row_hashes
from sparkfold.session import checkpoint_dir, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Lowest bit and width of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GOLAY_GENERATOR = 0b101011100011
#: Groups up to this size are compared offset by offset, larger ones by search.
SMALL_GROUP = 4

_BYTE_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned integer."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: A-Z and ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        hashes = [digest(joined, HASH_SEED)]
    else:
        hashes = [digest(joined[s : e - 1], HASH_SEED) for s, e in zip(starts, ends[shingle_words - 1 :])]
    by_byte = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    counts = np.stack([np.bincount(by_byte[:, k], minlength=256) for k in range(8)]) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fp`` and ``keep``: each document's fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            columns = [batch.column(0), np.array(found, np.uint64).view(np.int64), *batch.columns[2:]]
            yield pa.record_batch(columns, ["doc_id", "fp", *keep])

    schema = ", ".join(["doc_id long", "fp long", *(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)])
    return docs.select("doc_id", "text", *keep).mapInArrow(run, schema)


@functools.cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parity of each 12-bit message; for each syndrome, the errors of weight four or less, and their number."""
    parity = np.zeros(4096, np.int64)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY_GENERATOR << (bit - 11)
        parity[message] = rest
    errors, number = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            syndrome = parity[error >> 11] ^ (error & 2047)
            errors[syndrome, number[syndrome]] = error
            number[syndrome] += 1
    return parity, errors, number


def codeword_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices (n x 6) of the codewords within distance four of 23-bit words, and which of them are used."""
    parity, errors, number = _golay_tables()
    syndromes = parity[words >> 11] ^ (words & 2047)
    return (words[:, None] ^ errors[syndromes]) >> 11, np.arange(6) < number[syndromes][:, None]


def match_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of unsigned fingerprints, as ``(row, key)``; linked fingerprints share at least one."""
    parts = [((fps >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    rows = [np.arange(len(fps))] * 3
    keys = [part | (k << 24) for k, part in enumerate(parts)]
    near = [codeword_indices(part) for part in parts]
    for k, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)), start=3):
        pairs = (near[i][0][:, :, None] << 12) | near[j][0][:, None, :] | (k << 24)
        row, a, b = np.nonzero(near[i][1][:, :, None] & near[j][1][:, None, :])
        rows.append(row)
        keys.append(pairs[row, a, b])
    return np.concatenate(rows), np.concatenate(keys)


def _search(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Link a group as a forest: each found member looks for partners among those not found yet."""
    rest = fps
    while len(rest) > 1:
        queue, rest = [rest[:1]], rest[1:]
        while queue and len(rest):
            for seed in queue.pop():
                near = np.bitwise_count(rest ^ seed) <= max_bits
                if near.any():
                    yield seed, rest[near]
                    queue.append(rest[near])
                    rest = rest[~near]
                if not len(rest):
                    break


def _links(keys: np.ndarray, fps: np.ndarray, max_bits: int) -> np.ndarray:
    """Verified links (n x 2) among fingerprints that share a key; ``keys`` is sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, len(keys)])
    found = []
    for size in range(2, SMALL_GROUP + 1):
        group = starts[sizes == size]
        for i, j in itertools.combinations(range(size), 2):
            a, b = fps[group + i], fps[group + j]
            near = np.bitwise_count(a ^ b) <= max_bits
            found.append(np.stack([a[near], b[near]], 1))
    for k in np.flatnonzero(sizes > SMALL_GROUP):
        for seed, near in _search(fps[starts[k] : starts[k] + sizes[k]], max_bits):
            found.append(np.stack([np.full(len(near), seed), near], 1))
    links = np.concatenate(found) if found else np.zeros((0, 2), np.uint64)
    links.sort(axis=1)
    return np.unique(links, axis=0)


def similar_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` with at most ``max_bits`` differing bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"keys find up to {MAX_BITS} differing bits, not {max_bits}")
    ship_package(distinct.sparkSession)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch.column(0).to_numpy()
            for at in range(0, len(fps), 4096):
                part = fps[at : at + 4096]
                rows, keys = match_keys(part.view(np.uint64))
                yield pa.record_batch([keys, part[rows]], ["key", "fp"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                keys = np.concatenate([keys, batch.column(0).to_numpy()])
                fps = np.concatenate([fps, batch.column(1).to_numpy().view(np.uint64)])
            # The last key may go on in the next batch.
            cut = len(keys) if batch is None else int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if cut:
                links = _links(keys[:cut], fps[:cut], max_bits).view(np.int64)
                yield pa.record_batch([links[:, 0], links[:, 1]], ["a", "b"])
                keys, fps = keys[cut:], fps[cut:]

    return (
        distinct.select("fp")
        .mapInArrow(spread, "key long, fp long")
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link, "a long, b long")
    )


def _classes(marked: DataFrame, value: Column, max_bits: int) -> DataFrame:
    """``fp, first, component``: each fingerprint's smallest ``value`` and its group."""
    classes = marked.groupBy("fp").agg(F.min(value).alias("first"))
    components = connected_components(similar_fingerprints(classes, max_bits)).withColumnRenamed("node", "fp")
    return classes.join(components, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id``: the smallest doc_id reachable over links between fingerprints."""
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    classes = _classes(marked, F.col("doc_id"), max_bits)
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(classes.join(smallest, "component").select("fp", "component_id"), "fp").select(
        "doc_id", "fp", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of each group of near copies: the one with the smallest doc_id.

    Rows that share this doc_id are told apart by their hashes, and equal rows count as
    one.  A row without a doc_id stays only if no row of its group has one.
    """
    checkpoint_dir(docs.sparkSession)
    hashes = row_hashes(docs.columns)
    marked = fingerprints(docs.withColumns(hashes), shingle_words, tuple(hashes)).checkpoint()
    classes = _classes(marked, F.struct(F.col("doc_id").isNull(), "doc_id", *hashes), max_bits)
    first = classes.groupBy("component").agg(F.min("first").alias("first")).select(*[f"first.{h}" for h in hashes])
    return distinct_rows(docs).join(first, list(hashes), "left_semi").select(docs.columns)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near copies."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
