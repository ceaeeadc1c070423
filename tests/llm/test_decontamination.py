import hashlib
import random
import re

import pytest

from callgrid.llm import decontamination as leaks

DOCS = "doc_id long, text string, overlap string, doc int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_overlap(text, items, size=10):
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        own = plain_words(item)
        for i in range(max(1, len(own) - size + 1) if own else 0):
            window = own[i:i + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(item_id)
    return len(words), sorted(hit), sorted(ids - {None})


def example():
    rng = random.Random(11)
    passage = lambda n: " ".join(rng.choice(["alpha", "beta", "Ümlaut", "x9", "delta", "the"]) for _ in range(n))
    items = [(i, passage(rng.randrange(9, 40))) for i in range(30)]
    items += [(40, "Short one"), (41, "Solo"), (42, ""), (43, None), (None, passage(12)), (5, "again other words"),
              (44, "z z z z z z z z z z z z"), (45, items[0][1])]
    texts = [None, "", "...", "solo", "a SHORT, one!", "short two one", "z " * 40, "z z z", items[0][1], passage(3000)]
    for _ in range(40):
        own = (items[rng.randrange(30)][1]).split()
        start = rng.randrange(len(own))
        texts.append(passage(15) + ". " + " , ".join(own[start:start + rng.randrange(4, 25)]).upper() + " - " + passage(9))
    return items, [(i % 45, t, "x", 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("at_once", [200_000, 60])
def test_overlap_equals_brute_force(spark, at_once):
    items, docs = example()
    marked = leaks.mark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"),
                                windows_at_once=at_once).collect()
    got = sorted((r.doc.doc_id, r.doc.text or "", r.doc.text is None, *r.overlap) for r in marked)
    assert got == sorted((i, t or "", t is None, *plain_overlap(t, items)) for i, t, *_ in docs)
    assert 10 < sum(bool(r.overlap.places) for r in marked) < len(docs) - 3


def test_clean_rows_stay_whole(spark):
    items, docs = example()
    kept = leaks.drop_contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert kept.columns == ["doc_id", "text", "overlap", "doc"]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(repr(d) for d in docs if not plain_overlap(d[1], items)[1])


def test_empty_tables(spark):
    items, docs = example()
    none, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id long, text string")
    assert leaks.mark_overlap(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert leaks.drop_contaminated(spark.createDataFrame(docs, DOCS), no_items).count() == len(docs)


def test_query_digests_the_items(spark, tmp_path):
    spark.createDataFrame([(1, "one two three"), (2, "none")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, "two"), (9, "three"), (7, "four")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    first, second = sorted(leaks.contaminated_documents(spark, str(tmp_path)).collect())
    assert tuple(first) == (1, 3, 2, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert tuple(second) == (2, 1, 0, 0, hashlib.sha256(b"").hexdigest(), False)
