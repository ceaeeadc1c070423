"""Find benchmark passages in a corpus by a prefix-filtered set join.

A benchmark item is cut into windows of ``window_words`` consecutive words; a
document is contaminated when it holds all words of a window, in order.  Each
window is a set of word shingles.  Since a document must hold every one of
them, the window's rarest shingle in the corpus is a sufficient prefix: only
documents with that shingle are candidates.  The shingle's place in the window
bounds where the window could start in the document, the lengths bound where
it must end, and the words in between are then compared exactly.

The windows are broadcast, in blocks of a fixed number; a benchmark of several
blocks takes one pass over the corpus for each.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed, read_table

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
WINDOWS_AT_ONCE = 200_000

# Words are runs of digits, letters and any character beyond ASCII; A-Z count as a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                    for b in range(256))

Words = tuple[bytes, ...]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def shingles(words: list[bytes] | Words, size: int) -> Iterator[Words]:
    return zip(*(words[i:] for i in range(size)))


def _windows(benchmark: DataFrame, item_id: str, item_text: str, window_words: int) -> DataFrame:
    """Distinct rows (window, item_id), the window's words joined by spaces."""
    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        return pd.Series([[b" ".join(w).decode("utf-8", "surrogatepass")
                           for w in shingles(words, min(window_words, len(words)))] if words else []
                          for words in map(split_words, texts)])

    return benchmark.select(F.explode(cut(item_text)).alias("window"), F.col(item_id).alias("item_id")).distinct()


def _document_counts(docs: DataFrame, text_col: str, wanted: set[Words]) -> Counter:
    """In how many documents each of the ``wanted`` shingles occurs."""
    held = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, sizes = Counter(), {len(s) for s in held.value}
        for texts in batches:
            for words in map(split_words, texts["text"]):
                for size in sizes:
                    found.update(held.value.intersection(shingles(words, size)))
        yield pd.DataFrame({"shingle": [b" ".join(s) for s in found], "n": list(found.values())})

    counts = (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "shingle binary, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    return Counter({tuple(bytes(r.shingle).split(b" ")): r.n for r in counts.toLocalIterator()})


def _overlap(docs: DataFrame, text_col: str, rows: list, shingle_words: int) -> Column:
    """For each text, its number of words, the places hit by a window and the ids of the items hit."""
    items = defaultdict(list)
    for r in rows:
        items[tuple(r.window.encode("utf-8", "surrogatepass").split(b" "))].append(r.item_id)
    parts = {w: list(shingles(w, min(shingle_words, len(w)))) for w in items}
    counts = _document_counts(docs, text_col, {s for p in parts.values() for s in p})
    prefixes = defaultdict(list)
    for window, own in parts.items():
        rarest = min(own, key=lambda s: (counts[s], s))
        prefixes[rarest].append((own.index(rarest), window, items[window]))
    held = docs.sparkSession.sparkContext.broadcast(dict(prefixes))

    def search(words: list[bytes], sizes: set[int]) -> tuple[int, list[int], list[int]]:
        places, ids = set(), set()
        for size in sizes:
            found = held.value.keys() & shingles(words, size)
            for at, shingle in enumerate(shingles(words, size)) if found else ():
                for offset, window, own in held.value[shingle] if shingle in found else ():
                    start, end = at - offset, at - offset + len(window)
                    if start >= 0 and end <= len(words) and tuple(words[start:end]) == window:
                        places.update(range(start, end))
                        ids.update(own)
        return len(words), sorted(places), sorted(ids - {None})

    @F.pandas_udf("n_words long, places array<int>, items array<long>")
    def overlap(texts: pd.Series) -> pd.DataFrame:
        sizes = {len(s) for s in held.value}
        return pd.DataFrame([search(split_words(t), sizes) for t in texts], columns=["n_words", "places", "items"])

    return overlap(text_col)


def mark_overlap(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS,
                 windows_at_once: int = WINDOWS_AT_ONCE) -> DataFrame:
    """Rows (doc, overlap): each row of ``docs`` as a struct, and what it shares with the benchmark.

    ``overlap`` holds n_words, places (the word positions inside any occurrence of
    a window) and items (the distinct ids of items with such a window).  An item of
    fewer than ``window_words`` words is one window; null and empty texts have no
    words and share nothing.  Items without an id mark places but are not listed.
    """
    windows = checkpointed(_windows(benchmark, item_id, item_text, window_words))
    blocks = math.ceil(windows.select("window").distinct().count() / windows_at_once) or 1
    found = []
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block).collect()
        overlap = _overlap(docs, text_col, rows, shingle_words)
        if blocks == 1:
            return docs.select(F.struct("*").alias("doc"), overlap.alias("overlap"))
        found.append(checkpointed(docs.select(F.md5(text_col).alias("key"), overlap.alias("o"))
                                  .where("size(o.places) > 0").dropDuplicates(["key"])))
    # Equal texts share the same passages, so the blocks' findings meet by text.
    merged = found[0]
    for more in found[1:]:
        merged = merged.union(more)
    distinct = lambda field: F.sort_array(F.array_distinct(F.flatten(F.collect_list(field))))
    merged = merged.groupBy("key").agg(distinct("o.places").alias("places"), distinct("o.items").alias("items"))
    count = F.pandas_udf(lambda texts: pd.Series([len(split_words(t)) for t in texts], dtype="int64"), "long")
    return (docs.select(F.struct("*").alias("doc"), F.md5(text_col).alias("key"), count(text_col).alias("n_words"))
            .join(merged, "key", "left")
            .select("doc", F.struct("n_words", F.coalesce("places", F.array().cast("array<int>")).alias("places"),
                                    F.coalesce("items", F.array().cast("array<long>")).alias("items")).alias("overlap")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **parameters) -> DataFrame:
    """The rows of ``docs`` that share no window with the benchmark."""
    return mark_overlap(docs, benchmark, **parameters).where("size(overlap.places) = 0").select("doc.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words that lie in benchmark passages, and a digest of their items."""
    marked = mark_overlap(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"))
    ids = F.array_sort(F.transform("overlap.items", lambda i: i.cast("string")))
    return marked.select("doc.doc_id", "overlap.n_words", F.size("overlap.places").cast("long").alias("n_hit"),
                         F.size("overlap.items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"),
                         (F.size("overlap.places") > 0).alias("contaminated"))
