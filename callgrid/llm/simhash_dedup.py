"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two documents are linked when their 64-bit fingerprints differ in at most
``max_bits`` bits; a group is everything that links reach.

Fingerprints within ``max_bits`` bits agree wholly on one of ``max_bits + 1``
blocks of bits.  So each distinct fingerprint is sent to one task per block,
chosen by that block's bits.  There the fingerprints form a binary trie (a
sorted array whose nodes are ranges), rotated so that the shared block comes
first.  The join walks pairs of nodes from the top, adds up the bits in which
the two paths differ and drops a pair when they exceed the allowance.  A task
reports one link per fingerprint, to the smallest one it found connected,
never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed, read_table
from callgrid.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SHINGLES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 18


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, count, _SHINGLES_AT_ONCE):
        stop = min(count, start + _SHINGLES_AT_ONCE)
        shingles = map(b" ".join, zip(*(words[start + i:stop + i] for i in range(size))))
        digests = b"".join([xxhash.xxh64_digest(s, HASH_SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def trie_pairs(values: np.ndarray, shared_bits: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``values`` (sorted, distinct, uint64) within ``max_bits`` differing bits.

    Only values that agree on their first ``shared_bits`` bits are compared.  A
    trie node is a range of the array; a batch holds pairs of nodes at one depth
    with the bits in which their paths differ.  Large batches are cut in two, so
    memory stays bounded however many pairs there are.
    """
    tops = values >> np.uint64(64 - shared_bits)
    starts = np.flatnonzero(np.concatenate(([True], tops[1:] != tops[:-1]))) if len(values) else np.zeros(0, int)
    ends = np.append(starts[1:], len(values)).astype(np.int64)
    wide = ends - starts > 1
    starts, ends = starts[wide], ends[wide]
    waiting = [(shared_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while waiting:
        depth, pairs = waiting.pop()
        if pairs.shape[1] > _PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            waiting += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        left, left_end, right, right_end, differ = pairs
        single = (left_end - left == 1) & (right_end - right == 1)
        if single.any():
            i, j = left[single], right[single]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            yield i[near], j[near]
        left, left_end, right, right_end, differ = pairs[:, ~single]
        if not len(left):
            continue
        bit = np.uint64(1 << (63 - depth))
        below = ~np.uint64((1 << (64 - depth)) - 1)
        left_mid = np.searchsorted(values, (values[left] & below) | bit)
        right_mid = np.searchsorted(values, (values[right] & below) | bit)
        same = left == right
        children = np.concatenate([
            np.stack([left, left_mid, right, right_mid, differ]),
            np.stack([left_mid, left_end, right_mid, right_end, differ]),
            np.stack([left, left_mid, right_mid, right_end, differ + 1]),
            np.stack([left_mid, left_end, right, right_mid, differ + 1])[:, ~same]], axis=1)
        alive = ((children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
                 & ~((children[0] == children[2]) & (children[1] - children[0] == 1)))
        if alive.any():
            waiting.append((depth + 1, children[:, alive]))


def merge_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the sets of i and j in ``root``, where each entry leads to its set's smallest index."""
    while len(i):
        i, j = root[i], root[j]
        apart = i != j
        i, j = i[apart], j[apart]
        np.minimum.at(root, np.maximum(i, j), np.minimum(i, j))
        while (root[root] != root).any():
            root[:] = root[root]


def _rotated(values: np.ndarray, by: int) -> np.ndarray:
    return values if not by else (values << np.uint64(by)) | (values >> np.uint64(64 - by))


def _links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (fingerprint, other) that connect all fingerprints within ``max_bits`` bits."""
    blocks = max_bits + 1
    edges = [64 * b // blocks for b in range(blocks + 1)]
    keys = F.array(*[F.struct(F.lit(b).alias("block"),
                              F.shiftrightunsigned(F.shiftleft("fingerprint", edges[b]),
                                                   64 - edges[b + 1] + edges[b]).alias("bits"))
                     for b in range(blocks)])
    dealt = (fingerprints.select("fingerprint", F.explode(keys).alias("key"))
             .select("fingerprint", "key.block", "key.bits").repartition("block", "bits"))

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(b["block"].to_numpy(np.int8), b["fingerprint"].to_numpy(np.int64)) for b in batches]
        if not held:
            return
        block, value = (np.concatenate(x) for x in zip(*held))
        for b in range(blocks):
            values = np.sort(_rotated(value[block == b].view(np.uint64), edges[b]))
            root = np.arange(len(values))
            for i, j in trie_pairs(values, edges[b + 1] - edges[b], max_bits):
                merge_roots(root, i, j)
            back = _rotated(values, (64 - edges[b]) % 64).view(np.int64)
            moved = np.flatnonzero(root != np.arange(len(values)))
            yield pd.DataFrame({"fingerprint": back[moved], "other": back[root[moved]]})

    return dealt.mapInPandas(join, "fingerprint long, other long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (id, fingerprint, component_id) per row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own included.
    Null and empty texts have fingerprint 0 and are linked like any other.  Null ids
    are never a component's id unless it has no other.  Repeated rows give repeated
    rows; other columns are ignored.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    marked = checkpointed(docs.select(F.col(id_col).alias("id"), fingerprint(text_col).alias("fingerprint")))
    classes = checkpointed(marked.groupBy("fingerprint").agg(F.min("id").alias("least")))
    roots = connected_components(_links(classes.select("fingerprint"), max_bits))
    rooted = (classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = checkpointed(rooted.join(groups, "root").select("fingerprint", "component_id"))
    return marked.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")


def keep_one_of_each_group(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS,
                           max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of near duplicates.

    Rows are told apart by a number given here, so repeated rows and repeated or
    null ids leave exactly one row of their group too.
    """
    numbered = checkpointed(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    groups = near_duplicates(numbered, "row", f"doc.{text_col}", shingle_words, max_bits)
    return numbered.join(groups.where("row = component_id"), "row", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
