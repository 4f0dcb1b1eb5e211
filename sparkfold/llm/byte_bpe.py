"""Byte-level BPE encoding and decoding of whole corpora.

The corpus's most frequent words are counted over all documents, encoded once, and
compiled into a transducer (:mod:`sparkfold.llm.lexicon`) that every worker maps into
memory.  Words that it lacks are merged exactly, pair by pair in rank order.  Encoding
is a map over documents: no shuffle, and a lost executor only repeats its own tasks.

Defined results for odd rows: a null text counts as empty and gives no ids; the text of
a special token becomes that token; repeated rows are encoded alike; an empty table
gives an empty result; extra columns pass through.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import os
import re
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from sparkfold.llm.lexicon import Lexicon, compile_lexicon
from sparkfold.session import checkpoint_dir, ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Words the lexicon holds at most; it is built on the driver and sent to every executor.
LEXICON_WORDS = 50_000
#: Words a worker remembers before it starts anew.
CACHE_WORDS = 800_000
#: Characters of text that are split into words at a time.
SLICE_CHARS = 500_000
#: From this many bytes on, a word is merged with a heap.
LONG_WORD = 100
#: Stands for the rank of a pair that the vocabulary does not merge.
NO_MERGE = np.int64(1 << 62)

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern of byte-level BPE vocabularies.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: The same words of a text that holds ASCII only, for the standard library's faster matcher.
ASCII_SPLIT = re.compile(
    r"'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
JVM_WORDS = r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks, token bytes and special tokens of a tokenizer file."""

    def __init__(self, description: str):
        tokenizer = json.loads(description)
        letters, ids = _byte_letters(), tokenizer["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        # Rank and merged id share one integer, so that the smallest value is the next merge.
        self.merges = {}
        for rank, pair in enumerate(tokenizer["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[a] << 32 | ids[b]] = rank << 32 | ids[a + b]
        self.pairs = np.array(sorted(self.merges), np.int64)
        self.merged = np.array([self.merges[p] for p in self.pairs.tolist()], np.int64)
        first = np.array(self.byte_ids, np.int64)
        self.byte_merges = self._merges_of(np.repeat(first, 256), np.tile(first, 256))
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed token ids of each word; short words take their merges all at once."""
        short = [i for i, w in enumerate(words) if len(w) < LONG_WORD]
        packed = [b""] * len(words)
        for i, ids in zip(short, self._merge_short([words[i] for i in short])):
            packed[i] = ids
        for i in set(range(len(words))) - set(short):
            packed[i] = np.array(self._merge_long([self.byte_ids[b] for b in words[i]]), "<u4").tobytes()
        return packed

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged id of each pair, or ``NO_MERGE``."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.merged[at], NO_MERGE)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """In each step every unfinished word merges all places of its lowest-ranked pair."""
        letters = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ids = np.array(self.byte_ids, np.int64)[letters]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        merge = np.full(len(ids), NO_MERGE)
        merge[:-1] = self.byte_merges[letters[:-1] << 8 | letters[1:]]
        merge[:-1][word[1:] != word[:-1]] = NO_MERGE
        finished = []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(merge, starts), np.diff(np.r_[starts, len(ids)]))
            done = best == NO_MERGE
            finished.append((word[done], ids[done]))
            chosen = (merge == best) & ~done
            # In a run such as "aaaa" every second pair counts.
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], place, 0))
            chosen &= (place - run) % 2 == 0
            ids = np.where(chosen, best & 0xFFFFFFFF, ids)
            keep = ~done & ~np.r_[False, chosen[:-1]]
            ids, word, merge, chosen = ids[keep], word[keep], merge[keep], chosen[keep]
            # Only pairs that hold a merged token have changed.
            changed = np.flatnonzero(chosen | np.r_[chosen[1:], False])
            after = np.minimum(changed + 1, len(ids) - 1)
            inside = (after > changed) & (word[after] == word[changed])
            merge[changed] = np.where(inside, self._merges_of(ids[changed], ids[after]), NO_MERGE)
        word = np.concatenate([w for w, _ in finished] or [word])
        ids = np.concatenate([i for _, i in finished] or [ids])[np.argsort(word, kind="stable")].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges from a heap of pairs over a linked list."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        find = self.merges.get
        heap = [(m, i) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (m := find(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            merge, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= len(ids) or find(ids[i] << 32 | ids[j]) != merge:
                continue
            ids[i], ids[j], after[i] = merge & 0xFFFFFFFF, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < len(ids) and (m := find(ids[k] << 32 | ids[after[k]])) is not None:
                    heapq.heappush(heap, (m, k))
        return [i for i in ids if i >= 0]


def split_words(text: str) -> list[str]:
    """The words and blanks that are encoded on their own."""
    return (ASCII_SPLIT if text.isascii() else SPLIT).findall(text)


class Encoder:
    """Encode texts with a vocabulary and a lexicon of frequent words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}

    def learn(self, words: set[str]) -> None:
        """Find the ids of words not met before: in the lexicon, else by merging."""
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHE_WORDS:
            self.known, new = {}, list(words)
        spelled = [w.encode("utf-8", "replace") for w in new]
        ranks = self.lexicon.find(spelled).tolist()
        self.known.update((w, self.lexicon.packed_ids(r)) for w, r in zip(new, ranks) if r >= 0)
        unseen = [i for i, r in enumerate(ranks) if r < 0]
        self.known.update(zip((new[i] for i in unseen), self.vocabulary.merge([spelled[i] for i in unseen])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        split, special = self.vocabulary.special_split, self.vocabulary.special
        parts = [split.split(t) if split else [t] for t in texts]
        pieces = [[w for p in row for w in ([p] if p in special else split_words(p))] for row in parts]
        self.learn(set().union(*pieces).difference(special))
        known = self.known
        if any(len(row) > 1 for row in parts):
            known = known | {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        return [b"".join(map(known.__getitem__, row)) for row in pieces]


def frequent_words(docs: DataFrame, limit: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts, at most ``limit``.

    Words are graded by count (sixteen grades for each doubling).  Whole grades are taken from the
    top while they fit, so that the driver receives a short histogram and the chosen words only.
    """
    checkpoint_dir(docs.sparkSession)
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(JVM_WORDS), F.lit(0))).alias("word"))
    grade = F.floor(16 * F.log2("count")).cast("int")
    graded = words.groupBy("word").count().select("word", grade.alias("grade")).checkpoint()
    sizes = sorted(graded.groupBy("grade").count().collect(), reverse=True)
    taken = [g for (g, _), total in zip(sizes, itertools.accumulate(n for _, n in sizes)) if total <= limit]
    return sorted(r.word for r in graded.where(F.col("grade") >= taken[-1]).collect()) if taken else []


def _read_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path, wholetext=True).first()[0]


def _share(spark: SparkSession, data: bytes) -> str:
    """Store a file in the shared checkpoint folder and have every executor fetch it; return its name."""
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    target = f"{checkpoint_dir(spark).rstrip('/')}/{name}"
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(target)
    return name


@functools.lru_cache(maxsize=2)
def _vocabulary(description: str) -> Vocabulary:
    return Vocabulary(description)


@functools.lru_cache(maxsize=1)
def _encoder(description: str, lexicon: str) -> Encoder:
    """One per Python worker, kept from task to task."""
    return Encoder(_vocabulary(description), Lexicon.open(SparkFiles.get(lexicon)))


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    start, part, chars = 0, [], 0
    for i, text in enumerate(texts):
        part.append(text.as_py() or "")
        chars += len(part[-1])
        if chars >= SLICE_CHARS:
            yield start, part
            start, part, chars = i + 1, [], 0
    if part:
        yield start, part


def _mapped(docs: DataFrame, source: str, field: StructField, change: Callable[[list], pa.Array]) -> DataFrame:
    """Add a column computed from ``source`` slice by slice."""
    kept = [f for f in docs.schema.fields if f.name != field.name]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, values in _slices(batch.column(batch.schema.get_field_index(source))):
                rows = batch.slice(start, len(values))
                columns = [rows.column(rows.schema.get_field_index(n)) for n in names]
                yield pa.record_batch([*columns, change(values)], [*names, field.name])

    return docs.mapInArrow(run, StructType([*kept, field]))


def encode(docs: DataFrame, tokenizer_path: str, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """Add ``ids``: the text's token ids, packed as little-endian 32-bit integers."""
    spark = docs.sparkSession
    ship_package(spark)
    description = _read_text(spark, tokenizer_path)
    vocabulary = _vocabulary(description)
    words = [w.encode() for w in frequent_words(docs, lexicon_words)]
    entries = {w: np.frombuffer(ids, "<u4").tolist() for w, ids in zip(words, vocabulary.merge(words))}
    name = _share(spark, compile_lexicon(entries).tobytes())
    shared = spark.sparkContext.broadcast(description)
    return _mapped(
        docs,
        "text",
        StructField("ids", BinaryType()),
        lambda texts: pa.array(_encoder(shared.value, name).encode([t or "" for t in texts]), pa.binary()),
    )


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``: the text of packed ``ids``; bytes that are no UTF-8 become U+FFFD."""
    spark = encoded.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(_read_text(spark, tokenizer_path))

    def texts(rows: list) -> pa.Array:
        spell = _vocabulary(shared.value).token_bytes.__getitem__
        return pa.array(
            [b"".join(map(spell, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in rows],
            pa.string(),
        )

    return _mapped(encoded, "ids", StructField("decoded", StringType()), texts)


def default_tokenizer() -> str:
    return "file://" + os.path.abspath(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text; return token counts and digests of ids and decoded text."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer_path).drop("text")
    return decode(encoded, tokenizer_path).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document, with the tokenizer that ``TOKENIZER_DIR`` holds."""
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())
