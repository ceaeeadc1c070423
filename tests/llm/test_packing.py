import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from callgrid.llm import packing

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)
TEXTS = [None, "", " \n\t ", "Hello, World!", "it's  1234 naïve École a b c d", "x\x1c!\x1d! y", "…—„q“ 你好 мир́ ́x",
         "word " * 5000, "nospace" * 3000, "I'LL don't <b>bold</b>", "ǅ İstanbul ΌΣΟΣ ﬁne"]


def plain_best_fit(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
            rooms.append(min(fits) - length)
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


@pytest.mark.parametrize("capacity, least", [(1, 1), (7, 1), (64, 1), (100, 30), (2048, 1)])
def test_best_fit_equals_plain_search(capacity, least):
    rng = random.Random(capacity)
    for n in (0, 1, 5, 400):
        lengths = np.array([rng.randint(least, capacity) for _ in range(n)], np.int64)
        bins, offsets = packing.best_fit_decreasing(lengths, capacity)
        held = defaultdict(list)
        for b, o, length in zip(bins, offsets, lengths):
            held[b].append((o, length))
        rooms = []
        for own in held.values():
            at = 0
            for offset, length in sorted(own):
                assert offset == at
                at += length
            rooms.append(capacity - at)
        assert sorted(rooms) == plain_best_fit(lengths.tolist(), capacity)


def test_cached_words_give_the_tokenizers_ids():
    tokenizer = Tokenizer.from_file(PATH)
    cache = packing.WordCache(open(PATH, encoding="utf-8").read())
    for text in TEXTS + TEXTS:
        assert np.frombuffer(cache.encode(text), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_token_is_packed_once(spark):
    tokenizer = Tokenizer.from_file(PATH)
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "x") for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length string")
    rows = packing.packed_pieces(docs, PATH).collect()
    expected = []
    for i, text in enumerate(TEXTS * 3):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(-1 if i == 3 else i // 2, p, p * 2048, len(ids[p * 2048:][:2048]), zlib.crc32(ids[p * 2048:][:2048].tobytes()))
                     for p in range(-(-len(ids) // 2048))]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(expected)
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_groups_have_their_own_sequences(spark):
    pieces = spark.range(500).selectExpr("id", "1 + id % 9 as length")
    rows = packing.pack(pieces, 10, pieces_per_group=50).collect()
    assert len(rows) == 500
    spans = [(r.sequence_id, r.offset + i) for r in rows for i in range(r.length)]
    assert len(spans) == len(set(spans)) and max(o for _, o in spans) < 10


def test_empty_table(spark):
    assert packing.packed_pieces(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
