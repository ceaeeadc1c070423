"""Tokenize documents and pack them into training sequences of a fixed length.

Each document's tokens are followed by a separator id.  Only documents longer
than a sequence are cut.  Pieces are packed best fit decreasing: the longest
first, each into the open sequence that it fills most tightly.  The sequences'
remaining capacities are the leaves of a segment tree, so the tightest one is
found in logarithmic time.  Packing runs in groups of a fixed number of pieces
dealt at random; a group leaves about one sequence partly filled, so groups of
thousands cost next to nothing.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callgrid.llm.common import checkpointed, read_table

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0
PIECES_PER_GROUP = 20_000
CACHE_BYTES = 128 << 20
ENTRY_BYTES = 200
VOCABULARY = "word_bpe_49k.json"


class WordCache:
    """Token ids of texts, as little-endian 32-bit integers, with each distinct word encoded once.

    Right for vocabularies whose tokens never span white space.  The cache starts
    anew when it exceeds about ``CACHE_BYTES``, at ``ENTRY_BYTES`` a word beside its
    letters and ids.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.ids: dict[bytes, bytes] = {}
        self.held = 0

    def _learn(self, words: list[bytes]) -> None:
        encoding = self.tokenizer.encode([w.decode("utf-8", "replace") for w in words],
                                         is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4").tobytes()
        ends = 4 * np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(words)), "right")
        start = 0
        for word, end in zip(words, ends.tolist()):
            self.ids[word] = ids[start:end]
            start = end
        self.held += len(ids) + sum(map(len, words)) + ENTRY_BYTES * len(words)

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode("utf-8", "replace").split()
        if self.held > CACHE_BYTES:
            self.ids, self.held = {}, 0
        new = list(set(words).difference(self.ids))
        if new:
            self._learn(new)
        return b"".join(map(self.ids.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> WordCache:
    """A worker serves many tasks; between them it keeps the words it has learned."""
    return WordCache(vocabulary)


def token_pieces(docs: DataFrame, vocabulary_path: str, text_col: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                 separator_id: int = SEPARATOR_ID) -> DataFrame:
    """Rows (doc, piece, start, length, ids): each document's tokens, cut to at most ``sequence_tokens``.

    ``ids`` holds the token ids as little-endian 32-bit integers.  A null or empty
    text is its separator alone.  The vocabulary file is read here and sent to the
    tasks, which need no access to it.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    separator, size = np.array([separator_id], "<u4").tobytes(), 4 * sequence_tokens

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        encoder = _encoder(vocabulary.value)
        every = [encoder.encode(t) + separator for t in texts]
        return pd.Series([[ids[i:i + size] for i in range(0, len(ids), size)] for ids in every])

    return (docs.select(F.struct("*").alias("doc"), F.posexplode(cut(text_col)).alias("piece", "ids"))
            .select("doc", "piece", (F.col("piece").cast("long") * sequence_tokens).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each length; no length exceeds ``capacity``."""
    leaves = 1 << capacity.bit_length()
    filled = bytearray(2 * leaves)  # whether an open bin has a capacity below this node
    open_bins: list[list[int]] = [[] for _ in range(leaves)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        node = leaves + length
        while node > 1 and not filled[node]:
            # Up until a right-hand neighbour holds a larger capacity.
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            node += node > 1
        if node > 1:
            while node < leaves:
                node = 2 * node if filled[2 * node] else 2 * node + 1
            room = node - leaves
            chosen = open_bins[room].pop()
            while node and not (open_bins[room] if node >= leaves else filled[2 * node] or filled[2 * node + 1]):
                filled[node] = 0
                node >>= 1
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - room
        node = leaves + room - length
        open_bins[room - length].append(chosen)
        while node and not filled[node]:
            filled[node] = 1
            node >>= 1
    return bins, offsets


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pieces_per_group: int = PIECES_PER_GROUP) -> DataFrame:
    """``pieces`` with a sequence_id and an offset for each row, by its ``length`` column.

    Sequence ids are unique but not consecutive.  The pieces of a sequence fill it
    from offset 0 without gaps.
    """
    pieces = checkpointed(pieces)
    groups = math.ceil(pieces.count() / pieces_per_group) or 1
    group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def fill(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        bins, offsets = best_fit_decreasing(table["length"].to_numpy(), sequence_tokens)
        return (table.drop_columns("sequence_group")
                .append_column("sequence_id", pa.array(bins + (key[0].as_py() << 32)))
                .append_column("offset", pa.array(offsets)))

    return pieces.withColumn("sequence_group", group).groupBy("sequence_group").applyInArrow(fill, schema)


def packed_pieces(docs: DataFrame, vocabulary_path: str, id_col: Column | str = "doc_id") -> DataFrame:
    """The place of each document piece in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(docs.select(F.col(id_col).alias("doc_id"), "text"), vocabulary_path)
    return pack(pieces.select("doc.doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences; ``vocabulary_dir`` defaults to TOKENIZER_DIR."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return packed_pieces(read_table(spark, data_dir, "documents"), os.path.join(folder, VOCABULARY))
