"""Align the tokens of two tokenizers and find how often their tokens meet across a corpus.

Tokenizer A is a byte-level BPE vocabulary, tokenizer B a piece model with byte fallback.
Places in a text where tokens of both end cut it into groups; tokens of one group are
linked.  A first pass aligns every document and counts in how many documents each pair of
ids is linked.  The distinct pairs get a minimal perfect hash, built shard by shard, so
that counts need no keys on the way: parts of the corpus add them up in dense vectors, and
vectors are summed in a tree.  The second pass aligns the documents again and looks the
counts up; the stored key verifies every hit.  Hash and counts are written to the shared
folder, from where every executor fetches them (17 bytes a pair); they never pass through
the driver.

Words that both tokenizers encode on their own are aligned once a worker and looked up
from then on.

Defined results for odd rows: a null or empty text has no tokens, and neither has one that
a tokenizer doesn't give back byte by byte, such as a text with U+2581; repeated rows count
as documents of their own; an empty table gives an empty result; columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections import defaultdict
from collections.abc import Collection, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparkfold.llm.byte_bpe import ASCII_SPLIT, SPLIT, Vocabulary
from sparkfold.session import job_folder, ship_package

BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
#: Words a worker remembers before it starts anew.
CACHE_WORDS = 500_000
#: Characters of text that are aligned at a time.
SLICE_CHARS = 2_000_000
#: Distinct pairs a task counts before it hands them on.
HELD_PAIRS = 2_000_000
#: Shards of the distinct pairs, and vectors of each that are added up on their own.
SHARDS = 64
BRANCHES = 8
#: Decimal digits that an id has at most.
DIGITS = 7

_LETTERS, _DIGITS, _BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
#: The words of byte-level BPE vocabularies in Latin-1 texts, for the standard library's faster matcher.
LATIN_SPLIT = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_BLANKS}{_LETTERS}{_DIGITS}]+"
    rf"|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+"
)

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def split_words(text: str) -> list[str]:
    """The words and blanks that tokenizer A encodes on their own."""
    if text.isascii():
        return ASCII_SPLIT.findall(text)
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return LATIN_SPLIT.findall(text)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in order, by sorting in place."""
    values.sort()
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def _sums_to(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of all values before each end."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])[ends]


def _written(ids: int, marks: bytes) -> np.ndarray:
    """Each id in decimal, once with either mark behind it; zeros fill the rows."""
    rows = [b"%d%c" % (i, mark) for i in range(ids) for mark in marks]
    return np.array(rows, f"S{DIGITS + 1}").view(np.uint8).reshape(len(rows), DIGITS + 1)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-mixed 64-bit hashes."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class PerfectHash:
    """Number distinct keys from 0 without gaps, in about four bits a key.

    Each level is a bit field; keys that no other key meets there are numbered by the bits
    set before theirs, the others go on to the next level.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ones = [np.bitwise_count(level).astype(np.int64) for level in levels]
        self.ranks, before = [], 0
        for count in ones:
            self.ranks.append(before + np.cumsum(count) - count)
            before += int(count.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            words = len(keys) // 32 + 1
            place = _mixed(keys, len(levels)) % np.uint64(64 * words)
            alone = np.bincount(place.astype(np.int64), minlength=64 * words) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            keys = keys[~alone[place.astype(np.int64)]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number or -1 for keys that were not given."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for seed, (level, ranks) in enumerate(zip(self.levels, self.ranks)):
            place = _mixed(keys[left], seed) % np.uint64(64 * len(level))
            word, bit = (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
            hit = level[word] >> bit & np.uint64(1) == 1
            below = level[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (ranks[word] + np.bitwise_count(below))[hit]
            left = left[~hit]
        return found

    def pack(self) -> bytes:
        sizes = [len(self.levels), *map(len, self.levels)]
        return np.concatenate([np.array(sizes, "<u8"), *self.levels]).tobytes()

    @classmethod
    def unpack(cls, data: bytes) -> PerfectHash:
        values = np.frombuffer(data, "<u8")
        n = int(values[0])
        return cls(np.split(values[n + 1 :], np.cumsum(values[1 : n + 1]).astype(np.int64)[:-1]) if n else [])


def shard_of(pairs: np.ndarray) -> np.ndarray:
    return (_mixed(pairs, SHARDS) % np.uint64(SHARDS)).astype(np.int64)


class PairCounts:
    """Counts of pairs, and the highest count of each id of A."""

    def __init__(self, rows: list[dict]):
        self.shards = {r["shard"]: (PerfectHash.unpack(r["hash"]), np.frombuffer(r["keys"]), np.frombuffer(r["counts"])) for r in rows}
        self.shards = {s: (h, k.view(np.int64), c.view(np.int64)) for s, (h, k, c) in self.shards.items()}
        size = max((int(k.max() >> 32) + 1 for _, k, _ in self.shards.values() if len(k)), default=0)
        self.best = np.zeros(size, np.int64)
        for _, keys, counts in self.shards.values():
            np.maximum.at(self.best, keys >> 32, counts)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's count; 0 for pairs that only texts without tokens hold."""
        found, shard = np.zeros(len(pairs), np.int64), shard_of(pairs)
        order = np.argsort(shard, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(part) and int(shard[part[0]]) in self.shards:
                numbers, keys, counts = self.shards[int(shard[part[0]])]
                at = numbers.find(pairs[part])
                found[part] = np.where(keys[at] == pairs[part], counts[at], 0)
        return found


class Aligner:
    """Aligned words: sizes, linked pairs and, where ``counts`` are given, what they sum up to."""

    def __init__(self, description: str, model: bytes, counts: PairCounts | None = None):
        self.vocabulary, self.counts = Vocabulary(description), counts
        self.pieces = SentencePieceProcessor(model_proto=model)
        bytes_of = self.vocabulary.token_bytes
        self.a_size = np.array([len(bytes_of.get(i, b"")) for i in range(max(bytes_of) + 1)])
        spelled, self.inner = [], set()
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            if self.pieces.is_byte(i):
                spelled.append(bytes([int(piece[3:-1], 16)]))
                continue
            piece = piece.replace("▁", " ")
            spelled.append(piece.encode())
            if not self.pieces.is_control(i) and not self.pieces.is_unknown(i):
                self.inner.update(map("".join, zip(piece, piece[1:])))
        self.b_bytes, self.b_size = spelled, np.array([len(s) for s in spelled])
        self.a_digits, self.b_digits = _written(len(self.a_size), b",|"), _written(len(spelled), b",;")
        # Neighbours that A can part although B may join them; after an apostrophe, letters are such too.
        joints = [j for j in self.inner if j.isspace() or len(SPLIT.findall(j)) > 1] + ["'"]
        # Carriage returns are rare enough to stand for all joints that hold one.
        self.joints = {"\r" if "\r" in j else j for j in joints}
        # B puts a space before every text; behind a line feed, which it never joins to anything, a word stands as inside a text.
        self.lead = len(self.pieces.encode("\n"))
        if any("\n" in j for j in self.inner):
            raise ValueError("the piece model joins line feeds to other characters")
        self._reset()

    def _reset(self) -> None:
        # Words are numbered as they are first looked up.
        self.index: dict[str, int] = defaultdict(itertools.count().__next__)
        self.joined: set[str] = set()
        self.sizes = np.zeros((0, 7), np.int64)
        self.pairs, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.texts: list[str] = []

    def words(self, text: str) -> list[str]:
        """Parts of a space and the text that both tokenizers encode on their own."""
        words = split_words(" " + text)
        if any(j in text for j in self.joints) or text[0].isspace():
            joined = words[:1]
            for word in words[1:]:
                if joined[-1][-1] + word[0] in self.inner:
                    joined[-1] += word
                else:
                    joined.append(word)
            self.joined.update(set(joined).difference(words))
            return joined
        return words

    def number(self, words: list[Collection[str]]) -> np.ndarray:
        """Numbers of all texts' words in a row; words not met before are aligned."""
        numbers = np.fromiter(map(self.index.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.index) > CACHE_WORDS and len(self.sizes):
            joined = self.joined
            self._reset()
            self.joined = joined.intersection(chain.from_iterable(words)) if joined else joined
            return self.number(words)
        if new := len(self.index) - len(self.sizes):
            self._learn(list(islice(reversed(self.index), new))[::-1])
        return numbers

    def _learn(self, words: list[str]) -> None:
        """Columns of ``sizes``: tokens of A and B, groups, links, best links, sum of counts, whether bytes differ."""
        split = [split_words(w) if w in self.joined else (w,) for w in words] if self.joined else None
        encoded = [w.encode() for w in words]
        merged = self.vocabulary.merge([w.encode() for w in chain.from_iterable(split)] if split else encoded)
        a = np.frombuffer(b"".join(merged), "<u4").astype(np.int64)
        n_a = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        if split:
            n_a = np.add.reduceat(n_a, np.cumsum([0, *map(len, split)])[:-1])
        rows = [ids[self.lead :] for ids in self.pieces.encode(["\n" + w for w in words], num_threads=1)]
        n_b = np.fromiter(map(len, rows), np.int64, len(rows))
        b = np.fromiter(chain.from_iterable(rows), np.int64, n_b.sum())
        bad = self._misspelled(encoded, rows, b, n_b)
        if bad.any():
            a, b = a[~np.repeat(bad, n_a)], b[~np.repeat(bad, n_b)]
            n_a, n_b = np.where(bad, 0, n_a), np.where(bad, 0, n_b)
        # Groups end where tokens of both end; all words lie in one row of bytes.
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ended = np.zeros((2, a_ends[-1] + 1 if len(a) else 1), bool)
        ended[0, a_ends], ended[1, b_ends] = True, True
        a_last, b_last = ended[1, a_ends], ended[0, b_ends]
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b
        links = in_b[a_group]
        one = np.repeat(np.arange(len(a)), links)
        two = np.arange(len(one)) - np.repeat(np.cumsum(links) - links - first_b[a_group], links)
        pairs = a[one] << 32 | b[two]
        # Sums over each word's tokens are differences of sums over all tokens.
        a_word = np.cumsum(n_a)
        link_ends = _sums_to(links, a_word)
        sizes = np.zeros((len(words), 7), np.int64)
        sizes[:, 0], sizes[:, 1], sizes[:, 3], sizes[:, 6] = n_a, n_b, np.diff(link_ends, prepend=0), bad
        sizes[:, 2] = np.diff(_sums_to(a_last, a_word), prepend=0)
        if self.counts:
            counts = self.counts.find(pairs)
            highest = self.counts.best[np.minimum(a[one], len(self.counts.best) - 1)]
            sizes[:, 4] = np.diff(_sums_to(counts == highest, link_ends), prepend=0)
            sizes[:, 5] = np.diff(_sums_to(counts, link_ends), prepend=0)
            # Ids of A and B with the mark that follows them, in the order of groups.
            place_a, place_b = np.arange(len(a)) + first_b[a_group], np.arange(len(b)) + (first_a + in_a)[b_group]
            digits = np.empty((len(a) + len(b), DIGITS + 1), np.uint8)
            digits[place_a], digits[place_b] = self.a_digits[2 * a + a_last], self.b_digits[2 * b + b_last]
            written = digits > 0
            text = digits[written].tobytes().decode("ascii")
            ends = _sums_to(written.sum(axis=1), np.cumsum(n_a + n_b)).tolist()
            self.texts += [text[i:j] for i, j in zip([0, *ends], ends)]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ends = np.concatenate([self.ends, len(self.pairs) + link_ends])
        self.pairs = np.concatenate([self.pairs, pairs])

    def _misspelled(self, encoded: list[bytes], rows: list[list[int]], b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
        """Which words B doesn't give back byte by byte."""
        spell = self.b_bytes.__getitem__
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        same_sizes = np.array_equal(_sums_to(self.b_size[b], np.cumsum(n_b)), np.cumsum(sizes))
        if same_sizes and b"".join(map(spell, b.tolist())) == b"".join(encoded):
            return np.zeros(len(encoded), bool)
        return np.array([b"".join(map(spell, ids)) != w for ids, w in zip(rows, encoded)])

    def document_pairs(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of the texts, and how many texts hold each."""
        words = [set(self.words(t)) if t else () for t in texts]
        number = self.number(words)
        text = np.repeat(np.arange(len(texts)), list(map(len, words)))
        whole = np.bincount(text, self.sizes[number, 6], len(texts)) == 0
        text, number = text[whole[text]], number[whole[text]]
        count = self.ends[number + 1] - self.ends[number]
        at = np.arange(count.sum()) + np.repeat(self.ends[number] - np.cumsum(count) + count, count)
        pairs, code = np.unique(self.pairs[at], return_inverse=True)
        held = _distinct(np.repeat(text, count) * len(pairs) + code)
        return pairs, np.bincount(held % max(1, len(pairs)), minlength=len(pairs))

    def describe(self, texts: list[str]) -> tuple[np.ndarray, list[str]]:
        """Each text's sums of the first six sizes, and its groups."""
        words = [self.words(t) if t else [] for t in texts]
        numbers = self.number(words)
        ends = np.cumsum(list(map(len, words)), dtype=np.int64)
        sums = np.stack([np.diff(_sums_to(self.sizes[:, i][numbers], ends), prepend=0) for i in range(7)], axis=1)
        sums[sums[:, 6] > 0] = 0
        found, ends = list(map(self.texts.__getitem__, numbers.tolist())), ends.tolist()
        groups = ["".join(found[i:j])[:-1] if n else "" for i, j, n in zip([0, *ends], ends, sums[:, 0].tolist())]
        return sums[:, :6], groups


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of about ``SLICE_CHARS`` characters at a time."""
    rows, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            rows.append(doc_id)
            texts.append(text.as_py() or "")
            chars += len(texts[-1]) + 10
            if chars >= SLICE_CHARS:
                yield rows, texts
                rows, texts, chars = [], [], 0
    if rows:
        yield rows, texts


@functools.lru_cache(maxsize=1)
def _aligner(description: str, model: bytes, files: tuple[str, ...]) -> Aligner:
    """One per Python worker, kept from task to task."""
    rows = list(chain.from_iterable(pq.read_table(SparkFiles.get(f)).to_pylist() for f in files))
    return Aligner(description, model, PairCounts(rows) if rows else None)


def _fetched(table: DataFrame, name: str) -> tuple[str, ...]:
    """Write a table to the shared folder and have every executor fetch its files; return their names."""
    spark = table.sparkSession
    folder = job_folder(spark, name)
    table.write.parquet(folder)
    files = spark.read.parquet(folder).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return tuple(os.path.basename(f) for f in files)


def _summed(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, code = np.unique(np.concatenate(pairs), return_inverse=True)
    return keys, np.bincount(code, np.concatenate(counts), len(keys)).astype(np.int64)


def pair_counts(docs: DataFrame, description: str, model: bytes) -> DataFrame:
    """In how many documents each pair is linked: ``shard, hash, keys, counts``, packed arrays of 64-bit values."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((description, model))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = [], []
        for _, texts in _slices(batches):
            one, two = _aligner(*shared.value, ()).document_pairs(texts)
            pairs.append(one)
            counts.append(two)
            if sum(map(len, pairs)) > HELD_PAIRS:
                one, two = _summed(pairs, counts)
                pairs, counts = [one], [two]
                if len(one) > HELD_PAIRS // 2:
                    yield _pair_batch(one, two)
                    pairs, counts = [], []
        if pairs:
            yield _pair_batch(*_summed(pairs, counts))

    def number(key: tuple, rows: pa.Table) -> pa.Table:
        keys = rows.column("pair").to_numpy()
        numbers = PerfectHash.build(keys)
        ordered = np.empty(len(keys), np.int64)
        ordered[numbers.find(keys)] = keys
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "hash": [numbers.pack()], "keys": [ordered.tobytes()]})

    folder = job_folder(spark, "linked-pairs")
    (
        docs.select("doc_id", "text").mapInArrow(count, "shard int, pair long, n long")
        .withColumn("branch", F.spark_partition_id() % BRANCHES)
        .write.parquet(folder)
    )
    partial = spark.read.parquet(folder)
    distinct = partial.select("shard", "pair").distinct()
    hashes = distinct.groupBy("shard").applyInArrow(number, "shard int, hash binary, keys binary")
    hash_folder = job_folder(spark, "pair-hashes")
    hashes.write.parquet(hash_folder)
    hashes = spark.read.parquet(hash_folder)

    def fill(key: tuple, hashes: pa.Table, rows: pa.Table) -> pa.Table:
        numbers = PerfectHash.unpack(hashes.column("hash")[0].as_py())
        at = numbers.find(rows.column("pair").to_numpy())
        size = len(hashes.column("keys")[0].as_py()) // 8
        vector = np.bincount(at, rows.column("n").to_numpy(), size).astype(np.int64)
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "counts": [vector.tobytes()]})

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        vectors = [np.frombuffer(v.as_py(), np.int64) for v in rows.column("counts")]
        return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "counts": [np.sum(vectors, axis=0).tobytes()]})

    branches = partial.select("shard", "branch").distinct()
    spread = hashes.join(branches, "shard").select("hash", "keys", F.col("shard").alias("part"), F.col("branch").alias("twig"))
    vectors = (
        spread.groupBy("part", "twig")
        .cogroup(partial.groupBy("shard", "branch"))
        .applyInArrow(fill, "shard int, counts binary")
    )
    return hashes.join(vectors.groupBy("shard").applyInArrow(add, "shard int, counts binary"), "shard")


def _pair_batch(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(shard_of(pairs), pa.int32()), pa.array(pairs), pa.array(counts)], ["shard", "pair", "n"])


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Per document: tokens of A and B, groups, links, links with their A id's highest count, the sum of
    the links' counts, and the groups as text (ids of A, a bar, ids of B; groups parted by semicolons)."""
    spark = docs.sparkSession
    ship_package(spark)
    description = spark.read.text(byte_path, wholetext=True).first()[0]
    model = bytes(spark.read.format("binaryFile").load(piece_path).first().content)
    files = _fetched(pair_counts(docs, description, model), "pair-counts")
    shared = spark.sparkContext.broadcast((description, model))
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _slices(batches):
            sums, groups = _aligner(*shared.value, files).describe(texts)
            yield pa.record_batch([pa.array(ids, pa.int64()), *map(pa.array, np.ascontiguousarray(sums.T)), pa.array(groups, pa.string())], names)

    return docs.select("doc_id", "text").mapInArrow(run, ALIGNED)


def alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of all ``documents`` align, with a digest of each document's groups."""
    folder = os.path.abspath(os.environ["TOKENIZER_DIR"])
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    aligned = align(docs, f"file://{folder}/{BYTE_FILE}", f"file://{folder}/{PIECE_FILE}")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups_sha256", digest).drop("groups")
