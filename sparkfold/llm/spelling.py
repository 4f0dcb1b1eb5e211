"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The vocabulary is counted over all texts and compiled into minimal acyclic acceptors.
Composing an acceptor with a transducer that makes one edit and with the acceptor again
accepts exactly the pairs of near words.  The work is partitioned by the composition's
initial states: two words that differ by one edit share the first or the last half of
the shorter one, so every pair is accepted from the state that such a half leads to,
reading forwards or backwards.  Each task compiles the words behind its initial states
and composes states in arrays, one letter at a time.  No two words are compared beyond
the first letters after the edit that differ.

Defined results for odd rows: a null text has no words; a null ``doc_id`` counts as an
empty one; repeated rows count each; an empty table gives an empty result; columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.session import checkpoint_dir, ship_package

#: Letters a word must have at least, and places it must occur in.
MIN_LETTERS = 6
MIN_COUNT = 5
#: A near word counts as a word's form if it occurs this many times as often.
FORM_RATIO = 5
#: One in so many words of a document loses a letter, so that a clean corpus has variants to find.
TYPO_RATE = 199
#: Distinct words a task counts before it hands them on.
HELD_WORDS = 1_000_000
#: Words that are compiled into one acceptor; a larger group stays whole.
BATCH_WORDS = 20_000
#: Composed states that are followed at a time.
FRONTIER = 1_000_000

#: Latin-1 letters in lower case (A-Z only are lowered), all else as a blank.
_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 192 else 32 for b in range(256)
)


def split_words(text: str) -> list[bytes]:
    """Runs of Latin letters as Latin-1 bytes, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(_LETTERS).split()


def with_typos(doc_id: object, words: Counter[bytes], rate: int = TYPO_RATE) -> Iterator[tuple[bytes, int]]:
    """The document's words; those whose checksum with its id ``rate`` divides lose one letter."""
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    for word, n in words.items():
        h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if h % rate == 0:
            at = h % len(word)
            word = word[:at] + word[at + 1 :]
        yield word, n


def count_words(docs: DataFrame, typo_rate: int = TYPO_RATE) -> DataFrame:
    """``word, n`` for all words of at least ``MIN_LETTERS`` letters and ``MIN_COUNT`` places."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for word, n in with_typos(doc_id, Counter(split_words(text.as_py() or "")), typo_rate):
                    if len(word) >= MIN_LETTERS:
                        held[word] += n
                if len(held) > HELD_WORDS:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    parts = docs.select("doc_id", "text").mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _counted(held: Counter[bytes]) -> pa.RecordBatch:
    words = [w.decode("latin-1") for w in held]
    return pa.record_batch([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])


class Acceptor:
    """A minimal acyclic automaton of words in sorted order, with one initial state for each group.

    ``arcs`` holds state * 256 + letter in order and ``targets`` where they lead.  ``before``
    counts the state's words that sort before those of the arc, so that a path's sum and the
    group's first word number the word it spells.
    """

    def __init__(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray):
        words = np.arange(len(lengths))
        node, nodes = group, int(group[-1]) + 1
        self.first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        parent, letter, size = [np.full(nodes, -1)], [np.zeros(nodes, np.int64)], [np.bincount(group)]
        ends, levels = [], [nodes]
        # Words that share a prefix are neighbours and share its node.
        for depth in range(int(lengths.max()) + 1):
            ended = lengths[words] == depth
            ends.append(node[ended])
            words, node = words[~ended], node[~ended]
            if not len(words):
                break
            step = letters[starts[words] + depth].astype(np.int64)
            new = np.r_[True, (node[1:] != node[:-1]) | (step[1:] != step[:-1])]
            at = np.flatnonzero(new)
            parent.append(node[at])
            letter.append(step[at])
            size.append(np.diff(np.r_[at, len(words)]))
            node = nodes + np.cumsum(new) - 1
            nodes += len(at)
            levels.append(nodes)
        parent, letter, size = map(np.concatenate, (parent, letter, size))
        final = np.zeros(nodes, bool)
        final[np.concatenate(ends)] = True
        state = self._merge(parent, letter, final, levels)
        kept = np.unique(state, return_index=True)[1]
        self.final = final[kept]
        self.start = state[: levels[0]]
        # The arcs of one node of each state; letters ascend within a node.
        arc = np.flatnonzero(parent >= 0)
        arc = arc[kept[state[parent[arc]]] == parent[arc]]
        arc = arc[np.lexsort((letter[arc], state[parent[arc]]))]
        source = state[parent[arc]]
        self.arcs, self.targets = source << 8 | letter[arc], state[arc]
        self.offsets = np.searchsorted(source, np.arange(len(kept) + 1))
        total = np.cumsum(size[arc]) - size[arc]
        self.before = total - np.r_[total, 0][self.offsets[source]] + self.final[source]

    @staticmethod
    def _merge(parent: np.ndarray, letter: np.ndarray, final: np.ndarray, levels: list[int]) -> np.ndarray:
        """A state for each node; nodes share one if and only if the same continuations follow them."""
        for seed in range(1, 100):
            value = np.where(final, np.uint64(seed), np.uint64(0x9E3779B97F4A7C15))
            for low, high in zip(levels[-2::-1], levels[:0:-1]):
                mixed = value[low:high] * np.uint64(0xBF58476D1CE4E5B9) + letter[low:high].astype(np.uint64)
                for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                    mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
                np.add.at(value, parent[low:high], mixed ^ mixed >> np.uint64(31))
            state = np.unique(value, return_inverse=True)[1]
            # Equal hashes must mean equal ends and equal arcs.
            arc = np.flatnonzero(parent >= 0)
            arcs = np.bincount(parent[arc], minlength=len(parent))
            first = np.unique(state, return_index=True)[1][state]
            target = np.unique(np.stack([state[parent[arc]] << 8 | letter[arc], state[arc]]), axis=1)
            if (
                (final == final[first]).all()
                and (arcs == arcs[first]).all()
                and (np.diff(target[0]) > 0).all()
                and target.shape[1] == arcs[np.unique(first)].sum()
            ):
                return state
        raise RuntimeError("no hash tells the states apart")

    def follow(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every arc of every given state: the state's position and the arc."""
        low, count = self.offsets[states], self.offsets[states + 1] - self.offsets[states]
        place = np.repeat(np.arange(len(states)), count)
        return place, np.arange(len(place)) + np.repeat(low - np.cumsum(count) + count, count)


def near_pairs(words: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all pairs of a group's words that one edit turns into each other, each pair once.

    States are pairs of the acceptor's: until the edit both are the same one; after it, both follow equal letters.
    """
    found: list[np.ndarray] = []
    state, number = words.start, words.first
    while len(state):
        place, arc = words.follow(state)
        after = number[place] + words.before[arc]
        # The longer word has one letter more.
        edited = [(state[place], words.targets[arc], number[place], after)]
        # Both words have a letter of their own: pairs of arcs, the second later than the first.
        later = words.offsets[state[place] + 1] - arc - 1
        one = np.repeat(np.arange(len(arc)), later)
        two = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(later) - later, later)
        edited.append((words.targets[arc[one]], words.targets[arc[two]], after[one], after[two]))
        for part in edited:
            for at in range(0, len(part[0]), FRONTIER):
                found += _common_ends(words, *(x[at : at + FRONTIER] for x in part))
        state, number = words.targets[arc], after
    pairs = np.unique(np.concatenate(found or [np.zeros((2, 0), np.int64)], axis=1), axis=1)
    return pairs[0], pairs[1]


def _common_ends(words: Acceptor, one: np.ndarray, two: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[np.ndarray]:
    """Pairs of words from here on that continue alike to their ends."""
    found = []
    while len(one):
        both = words.final[one] & words.final[two]
        found.append(np.stack([a[both], b[both]]))
        place, arc = words.follow(one)
        wanted = two[place] << 8 | words.arcs[arc] & 255
        at = np.minimum(np.searchsorted(words.arcs, wanted), len(words.arcs) - 1)
        hit = words.arcs[at] == wanted if len(wanted) else np.zeros(0, bool)
        place, arc, at = place[hit], arc[hit], at[hit]
        a, b = a[place] + words.before[arc], b[place] + words.before[at]
        one, two = words.targets[arc], words.targets[at]
    return found


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every ordered pair of words ``word, n`` that are one edit apart.

    The shorter word's first or last half is common to both, so each word is dealt out by both
    halves, once as the shorter word (or one of equal length) and once as the longer.
    """
    ship_package(vocabulary.sparkSession)
    size = F.length("word")
    roles = [F.struct(F.lit(back).alias("back"), (size - less).alias("size")) for back in (False, True) for less in (0, 1)]
    dealt = (
        vocabulary.select("word", "n", F.explode(F.array(*roles)).alias("role"))
        .where(F.col("role.size") > 0)
        .withColumn("path", F.when(F.col("role.back"), F.reverse("word")).otherwise(F.col("word")))
        .select(F.struct("role", F.expr("substring(path, 1, role.size div 2)").alias("half")).alias("start"), "path", "n")
        .repartition("start")
        .sortWithinPartitions("start", "path")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Groups stay whole: all rows but those of the last group can go.
            start = batch.column(0)
            changes = np.flatnonzero(_differs(start))
            if len(changes) and sum(map(len, held)) + len(batch) >= BATCH_WORDS:
                cut = int(changes[-1]) + 1
                yield _pairs_of([*held, batch.slice(0, cut)])
                held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield _pairs_of(held)

    return dealt.mapInArrow(run, "word string, near string, near_n long")


def _differs(start: pa.StructArray) -> np.ndarray:
    """Whether each row but the first starts another group than the one before."""
    role, half = start.flatten()
    parts = [*role.flatten(), half]
    changed = np.zeros(max(0, len(start) - 1), bool)
    for part in parts:
        changed |= pc.not_equal(part[1:], part[:-1]).to_numpy(zero_copy_only=False)
    return changed


def _pairs_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(batches).combine_chunks()
    start, path, n = (rows.column(i).combine_chunks() for i in range(3))
    group = np.cumsum(np.r_[False, _differs(start)]).astype(np.int64)
    role, half = start.flatten()
    back, size = (part.to_numpy(zero_copy_only=False) for part in role.flatten())
    paths = [p.encode("latin-1") for p in path.to_pylist()]
    lengths = np.array([len(p) for p in paths])
    # The common half leads to the group's initial state.
    skipped = size // 2
    starts = np.cumsum(lengths) - lengths + skipped
    one, two = near_pairs(Acceptor(np.frombuffer(b"".join(paths), np.uint8), starts, lengths - skipped, group))
    # A pair belongs to the group of its shorter word, and to the backward one only if the first halves differ.
    mine = np.minimum(lengths[one], lengths[two]) == size[one]
    one, two = one[mine], two[mine]
    words = [p[::-1] if b else p for p, b in zip(paths, back.tolist())]
    seen = [b and words[i][:k] == words[j][:k] for i, j, b, k in zip(one.tolist(), two.tolist(), back[one], skipped[one].tolist())]
    one, two = (x[~np.array(seen, bool)] for x in (one, two))
    texts = pa.array([w.decode("latin-1") for w in words], pa.string())
    left, right = np.r_[one, two], np.r_[two, one]
    return pa.record_batch([texts.take(pa.array(left)), texts.take(pa.array(right)), n.take(pa.array(right))], ["word", "near", "near_n"])


def spelling_forms(vocabulary: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """Add to words ``word, n`` their commonest near word as ``form``, and the ``root`` that forms lead to."""
    checkpoint_dir(vocabulary.sparkSession)
    vocabulary = vocabulary.select("word", "n").checkpoint()
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    )
    follows = -F.col("best.n") >= ratio * F.col("n")
    words = (
        vocabulary.join(best, "word", "left")
        .select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(follows, F.col("best.word")).alias("form"),
            F.when(follows, -F.col("best.n")).alias("form_n"),
        )
        .checkpoint()
    )
    # Counts grow by the ratio with every step, which bounds the steps; each join doubles those taken.
    links = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(max(1, math.log(most, ratio))))):
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return words.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frequent word of ``documents`` with the form it is a variant of."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return spelling_forms(count_words(docs))
