import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from callgrid.llm import simhash_dedup as dedup
from callgrid.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, row string"


def plain_simhash(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
             .replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(ids, prints, max_bits):
    group = list(range(len(ids)))
    for i in range(len(ids)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for g, i in zip(group, ids):
        least[g] = min(i, least.get(g, i))
    return [least[g] for g in group]


@pytest.mark.parametrize("text", [None, "", " \n", "one", "Two words", "É a b C d e", "a b c a b c a b c", "x " * 70000])
def test_fingerprint_by_definition(text):
    assert dedup.simhash(text) % 2**64 == plain_simhash(text)


@pytest.mark.parametrize("shared_bits, spread", [(0, 12), (21, 64), (4, 20)])
def test_trie_join_finds_every_close_pair(shared_bits, spread):
    rng = random.Random(spread)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << rng.randrange(spread)) ^ (1 << rng.randrange(64)) for v in list(values) for _ in range(8)}
    values = np.array(sorted(values), np.uint64)
    found = {(min(i, j), max(i, j)) for a, b in dedup.trie_pairs(values, shared_bits, 2) for i, j in zip(a, b)}
    same = lambda a, b: not shared_bits or int(a) >> 64 - shared_bits == int(b) >> 64 - shared_bits
    assert found == {(i, j) for j in range(len(values)) for i in range(j)
                     if same(values[i], values[j]) and (int(values[i]) ^ int(values[j])).bit_count() <= 2}


def test_large_batches_are_cut_without_losing_pairs(monkeypatch):
    monkeypatch.setattr(dedup, "_PAIRS_AT_ONCE", 7)
    values = np.arange(64, dtype=np.uint64)
    found = sum(len(i) for i, _ in dedup.trie_pairs(values, 0, 2))
    assert found == 64 * (6 + 15) // 2


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(400)) for _ in range(12)]
    texts = [None, "", "  ", "word"] + base + base[:3]
    for t in base[:8]:
        for _ in range(5):
            words = t.split()
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rows = [(i * 3 % 101, t, "en", "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in dedup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [plain_simhash(t) for _, t, *_ in rows]
    assert [int(got[r[0]].fingerprint, 16) for r in rows] == prints
    assert [got[r[0]].component_id for r in rows] == plain_groups([r[0] for r in rows], prints, 2)
    assert len(set(plain_groups([r[0] for r in rows], prints, 2))) < len(rows) - 8


def test_one_row_stays_of_each_group(spark):
    docs = spark.createDataFrame([(1, "a b c d", "en", None), (1, "a b c d", "en", None), (None, "a b c d", None, None),
                                  (2, None, "fr", "k"), (3, "", "fr", "k"), (1, "other words here", "en", None)], DOCS)
    kept = dedup.keep_one_of_each_group(docs)
    assert kept.columns == ["doc_id", "text", "lang", "row"]
    assert sorted(r.text or "" for r in kept.collect()) == ["", "a b c d", "other words here"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert dedup.near_duplicates(docs).count() == 0
    assert dedup.keep_one_of_each_group(docs).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i + 1, i) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 540)]
    links = spark.createDataFrame(chain + star + [(7, 7), (900, 901), (901, 900)], "a long, b long")
    got = dict(connected_components(links).collect())
    assert got == ({i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 540)} | {901: 900})
