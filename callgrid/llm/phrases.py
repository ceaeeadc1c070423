"""Phrases whose words stand together more often than chance, mined separately for each language.

Phrases are counted by length, the shortest first: every task counts those in its
texts, and a shuffle adds the counts up.  A phrase is never more frequent than the
shorter ones at both of its ends, so only phrases whose ends are frequent are
counted; a table of bits tells which may be.  The texts are read once for each length,
however many phrases are frequent.

The single words of frequent phrases are put in double-array tries, which are broadcast;
every task moves the states of all its text positions one word ahead at a time and counts
the states reached.  A trie holds half a million words, more than most languages need.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed, read_table

LEAST_COUNT = 10
PHRASE_WORDS = 3
TOP_PHRASES = 2_000
TRIE_PHRASES = 500_000
BITS_PER_PHRASE = 16
MOST_BITS = 30
VECTOR_PARTS = 256
PIECE_TEXTS = 1_000
FEW_STEPS = 16

# A-Z count as a-z.  Marks that end a piece of text become full stops, which no word can hold.
_BOUNDARY = b"."
_TEXT_BYTES = bytes(b + 32 if 65 <= b <= 90 else 46 if b in b",;:!?\n\x0b\x0c\r" else 32 if b == 9 else b
                    for b in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_pieces(texts: list[str | None]) -> tuple[np.ndarray, pa.Array]:
    """The words of all texts as places in a list of distinct words; place 0 ends a piece of text."""
    joined = _BOUNDARY.join((t or "").encode("utf-8", "surrogatepass").translate(_TEXT_BYTES) for t in texts)
    joined = (_BOUNDARY + joined + _BOUNDARY).replace(_BOUNDARY, b" . ")
    pieces = pa.array([joined.strip(b" ")], pa.large_binary()).view(pa.large_string())
    words = pc.split_pattern(pieces, " ").flatten().dictionary_encode()
    places, distinct = words.indices.to_numpy(), words.dictionary.cast(pa.string())
    empty = pc.index(distinct, "").as_py()  # between two spaces
    return (places if empty < 0 else places[places != empty]), distinct


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    for batch in batches:
        for start in range(0, len(batch), PIECE_TEXTS):
            part = batch.slice(start, PIECE_TEXTS).to_pandas()
            for lang, texts in part.groupby("lang")["text"]:
                yield lang, *split_pieces(texts.tolist())


def _hashes(words: pa.Array) -> np.ndarray:
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def _longer(value: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of phrases that go on with one more of ``words``."""
    return value * _FACTOR + words


def _bit_places(value: np.ndarray, bits: int) -> np.ndarray:
    return ((value ^ (value >> np.uint64(32))) * _FACTOR >> np.uint64(64 - bits)).astype(np.int64)


def possible_phrases(lang: str, places: np.ndarray, words: pa.Array, size: int, frequent: np.ndarray | None) -> np.ndarray:
    """Where phrases of ``size`` words start that may be frequent.

    ``frequent`` tells, a bit for each hash, which phrases one word shorter may be.
    """
    own, found = _hashes(words)[places], places != 0
    value = own + _hashes(pa.array([lang]))[0]
    for length in range(2, size + 1):
        if length == size and frequent is not None:
            at = np.flatnonzero(found)
            bit = _bit_places(value[at], 3 + (len(frequent) - 1).bit_length())
            found[at] = frequent[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1
        found = found[:-1] & found[1:]
        value = _longer(value[:-1], own[length - 1:])
    return np.flatnonzero(found)


_PARTS = "part int, places binary, numbers binary"


def _in_parts(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``_PARTS`` with the numbers of a task's vector that are not zero."""
    places, size = np.flatnonzero(vector), _part_size(len(vector))
    cuts = np.searchsorted(places, np.arange(VECTOR_PARTS + 1) * size)
    for part in np.flatnonzero(np.diff(cuts)).tolist():
        own = places[cuts[part]:cuts[part + 1]]
        yield pa.RecordBatch.from_pylist([{"part": part, "places": (own - part * size).astype(np.uint32).tobytes(),
                                           "numbers": vector[own].astype(np.int64).tobytes()}],
                                         schema=pa.schema({"part": pa.int32(), "places": pa.binary(), "numbers": pa.binary()}))


def _part_size(length: int) -> int:
    return 8 * -(-length // (8 * VECTOR_PARTS))


def _add_up(parts: DataFrame, length: int, finish: Callable[[int, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """The rows that ``finish`` makes of each part of the sum of all tasks' vectors, and of the place where it starts.

    Parts with zeros only are left out.
    """
    size = _part_size(length)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, places, numbers in zip(batch["part"], batch["places"], batch["numbers"]):
                own = sums.setdefault(part, np.zeros(min(size, length - part * size), np.int64))
                own[np.frombuffer(places, np.uint32)] += np.frombuffer(numbers, np.int64)
        for part, own in sums.items():
            yield finish(part * size, own)

    return parts.repartition("part").mapInPandas(add, schema)


def _frequent_bits(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for each hash: whether one of ``phrases``, all of ``size`` words, has it."""
    bits = min(max((BITS_PER_PHRASE * phrases.count()).bit_length(), 16), MOST_BITS)
    part_size = _part_size(1 << bits)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _hashes(pc.split_pattern(batch["phrase"], " ").flatten()).reshape(-1, size)
            value = words[:, 0] + _hashes(batch["lang"])
            for i in range(1, size):
                value = _longer(value, words[:, i])
            part, at = np.divmod(_bit_places(value, bits), part_size)
            yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "place": pa.array(at, pa.int32())})

    def mark(key: tuple[pa.Scalar], places: pa.Table) -> pa.Table:
        held = np.zeros(part_size, bool)
        held[places["place"].to_numpy()] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": [np.packbits(held).tobytes()]})

    frequent = np.zeros((VECTOR_PARTS, part_size // 8), np.uint8)
    marked = phrases.mapInArrow(place, "part int, place int").groupBy("part").applyInArrow(mark, "part int, bits binary")
    for r in marked.toLocalIterator():
        frequent[r.part] = np.frombuffer(r.bits, np.uint8)
    return frequent.reshape(-1)


def _count_by_length(texts: DataFrame, size: int, least_count: int, shorter: np.ndarray | None) -> DataFrame:
    """Rows (lang, phrase, a): the phrases of ``size`` words that occur ``least_count`` times, and how often."""
    held = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, places, words in _by_language(batches):
            at = possible_phrases(lang, places, words, size, held.value)
            key = places[at].astype(np.int64)
            for more in range(1, size):  # shorter phrases are numbered anew, so that keys stay small
                key = pd.factorize(key)[0] * len(words) + places[at + more]
            number, distinct = pd.factorize(key)
            first = np.zeros(len(distinct), np.int64)
            first[number] = at
            phrases = pc.binary_join_element_wise(*(words.take(pa.array(places[first + i])) for i in range(size)), " ")
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(first), pa.string()), "phrase": phrases,
                                              "a": pa.array(np.bincount(number, minlength=len(first)), pa.int64())})

    rows = checkpointed(texts.mapInArrow(count, "lang string, phrase string, a long").groupBy("lang", "phrase")
                        .agg(F.sum("a").alias("a")).where(F.col("a") >= least_count))
    held.destroy()  # the checkpoint holds what it was needed for
    return rows


def frequent_phrases(texts: DataFrame, least_count: int, phrase_words: int) -> DataFrame:
    """Rows (lang, phrase, a): every phrase of two words and more that occurs ``least_count`` times, and how often."""
    found = [_count_by_length(texts, 2, least_count, None)]
    for size in range(3, phrase_words + 1):
        found.append(_count_by_length(texts, size, least_count, _frequent_bits(found[-1], size - 1)))
    return reduce(DataFrame.union, found)


@dataclass
class PhraseTrie:
    """A double array: state s moves on digit d to base[s] + d if check there is s.  State 0 is the root.

    A word is a number of two digits, so a state has few next ones.  The first word of
    every path is the language; its state counts all words of that language.
    """
    words: pa.Array
    width: int
    base: np.ndarray
    check: np.ndarray
    languages: dict[str, int]  # their states
    ends: np.ndarray  # the phrases' states

    @classmethod
    def build(cls, langs: pa.Array, phrases: pa.Array) -> PhraseTrie:
        split, langs = pc.split_pattern(phrases, " "), langs.dictionary_encode()
        sizes, words = pc.list_value_length(split).to_numpy(), split.flatten().dictionary_encode()
        phrase = np.repeat(np.arange(len(phrases)), sizes)
        paths = np.full((len(phrases), 1 + max(sizes, default=0)), -1)
        paths[:, 0] = langs.indices.to_numpy() + len(words.dictionary)
        paths[phrase, 1 + np.arange(len(phrase)) - (np.cumsum(sizes) - sizes)[phrase]] = words.indices.to_numpy()
        width = math.isqrt(len(words.dictionary) + len(langs.dictionary)) + 1
        trie = cls(words.dictionary, width, np.zeros(1, np.int32), np.full(1, -1, np.int32), {}, np.zeros(len(phrases), np.int64))
        for i, numbers in enumerate(paths.T):
            on = numbers >= 0
            for digits in np.divmod(numbers[on], width):
                trie._add_level(trie.ends[on], digits)
                trie.ends[on] = trie.base[trie.ends[on]] + digits
            if not i:
                trie.languages = dict(zip(langs.to_pylist(), trie.ends.tolist()))
        return trie

    def _add_level(self, states: np.ndarray, digits: np.ndarray) -> None:
        """Give each state a base from which the places of all its next digits are free.

        States with many next ones get a range of their own; the others try random places.
        """
        steps = np.unique(states * self.width + digits)
        parents, owner, sizes = np.unique(steps // self.width, return_inverse=True, return_counts=True)
        digits, start, large = steps % self.width, len(self.check), sizes > FEW_STEPS
        room = self.width * (np.count_nonzero(large) + 1) + 4 * len(steps)
        self.base = np.append(self.base, np.zeros(room, np.int32))
        self.check = np.append(self.check, np.full(room, -1, np.int32))
        base, waiting, fit, rng = start + self.width * (np.cumsum(large) - 1), np.ones(len(parents), bool), large, np.random.default_rng(1)
        while True:
            own = fit[owner]
            self.check[base[owner[own]] + digits[own]] = parents[owner[own]]
            waiting &= ~fit
            if not waiting.any():
                break
            base[waiting] = rng.integers(start, len(self.check) - self.width, np.count_nonzero(waiting))
            own = np.flatnonzero(waiting[owner])
            places = base[owner[own]] + digits[own]
            taken = self.check[places] >= 0
            taken |= pd.Series(places).duplicated().to_numpy()
            fit = waiting.copy()
            fit[owner[own[taken]]] = False
        self.base[parents] = base

    def count(self, lang: str, places: np.ndarray, words: pa.Array, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each state is reached, starting at every word of the text."""
        numbers = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()[places]
        at = np.flatnonzero(places) if lang in self.languages else places[:0]
        state = np.full(len(at), self.languages.get(lang, 0))
        while len(at):
            counts += np.bincount(state, minlength=len(counts))
            known = numbers[at] >= 0
            state, at = state[known], at[known]
            for place in (np.floor_divide, np.remainder):
                after = self.base[state] + place(numbers[at], self.width)
                held = self.check[after] == state
                state, at = after[held], at[held]
            at = at + 1


def _count_by_trie(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``count_phrases`` for candidates that fit one trie."""
    own = candidates.toArrow()
    trie = PhraseTrie.build(*(pa.concat_arrays(own[c].chunks or [pa.array([], pa.string())]) for c in ("lang", "phrase")))
    totals = pa.table({"lang": pa.array(trie.languages, pa.string()), "phrase": pa.array([""] * len(trie.languages), pa.string())})
    named = pa.concat_tables([own, totals.cast(own.schema)])
    held = texts.sparkSession.sparkContext.broadcast((trie, named))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, _ = held.value
        counts = np.zeros(len(trie.check), np.int64)
        for lang, places, words in _by_language(batches):
            trie.count(lang, places, words, counts)
        yield from _in_parts(counts[np.append(trie.ends, np.array([*trie.languages.values()], np.int64))])

    finish = lambda start, sums: held.value[1].slice(start, len(sums)).to_pandas().assign(a=sums)
    rows = checkpointed(_add_up(texts.mapInArrow(count, _PARTS), len(named), finish, "lang string, phrase string, a long"))
    held.destroy()  # the checkpoint holds what it was needed for
    return rows


def count_phrases(texts: DataFrame, candidates: DataFrame, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """Rows (lang, phrase, a): how often each of ``candidates`` occurs.

    An empty phrase stands for the number of all words in its language.
    """
    candidates = checkpointed(candidates)
    tries = math.ceil(candidates.count() / trie_phrases) or 1
    share = F.pmod(F.xxhash64("lang", "phrase"), F.lit(tries))
    counted = [_count_by_trie(texts, candidates.where(share == i)) for i in range(tries)]
    return reduce(DataFrame.union, counted).distinct()  # each trie counts the words of its languages


def score_phrases(counted: DataFrame, least_count: int, covered_percent: int = 50) -> DataFrame:
    """Rows (lang, phrase, a, l, r, n, score) for phrases of two words and more that no longer phrase covers.

    A phrase is cut in two where its parts, found ``l`` and ``r`` times, make it least
    surprising; the score is a million times a * a / (l * r), rounded down.  A longer
    phrase covers those within it that it makes up ``covered_percent`` of.
    """
    totals = counted.where("phrase = ''").select("lang", F.col("a").alias("n"))
    counted = counted.where((F.col("a") >= least_count) & (F.col("phrase") != "")).withColumn("words", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    long = counted.where("size(words) > 1")
    cuts = (long.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right")))
    parts = counted.select("lang", "phrase", "a")
    cuts = (cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
            .withColumn("score", F.expr("1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) "
                                        "div (cast(l as decimal(15)) * cast(r as decimal(15)))")))
    least = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: part(start, size)))))
    covers = (long.where("size(words) > 2").select("lang", inner.alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    return (least.join(totals, "lang").join(covers, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least_count: int = LEAST_COUNT,
                 phrase_words: int = PHRASE_WORDS, top: int = TOP_PHRASES, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by score, with their rank.

    Null texts count as empty, and texts without a language as a language of their
    own, ``und``.  Repeated rows count each time.
    """
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    frequent = frequent_phrases(texts, least_count, phrase_words)
    words = frequent.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct()
    counted = frequent.union(count_phrases(texts, words, trie_phrases))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (score_phrases(counted, least_count).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
