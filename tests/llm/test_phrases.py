import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from callgrid.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string, n int"


def plain_phrases(docs, least, longest, top):
    """All phrases counted one by one."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for lang in {d[2] or "und" for d in docs}:
        f, n = Counter(), 0
        for _, text, own, *_ in docs:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)) if (own or "und") == lang else ():
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                f.update(tuple(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
        found = []
        for p, a in f.items():
            longer = [f[q] for q in f if len(q) > len(p) and f[q] >= least and any(q[i:i + len(p)] == p for i in range(len(q)))] \
                if len(p) > 1 and a >= least else [a]
            if not any(100 * x >= 50 * a for x in longer):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def example(n, seed):
    rng = random.Random(seed)
    words = ["Of", "the", "of", "new", "york", "city", "été", "ÉTÉ", "a b", "x", "\x01", "und", "en"] + [f"w{i}" for i in range(30)]
    ends = [" ", " ", " ", "  ", "\t", ". ", ", ", "\n", "!", " \r\x0b"]
    text = lambda: "".join(rng.choice(words[:rng.randint(3, len(words))]) + rng.choice(ends) for _ in range(rng.randint(0, 80)))
    docs = [(i, text(), rng.choice(["en", "fr", None, "und"]), "new york", 1) for i in range(n)]
    return docs + docs[:10] + [(None, None, "en", None, None), (1, "", "de", "", 1), (1, "one two", "de", "", 1),
                               (1, "..,\n", None, "", 1), (2, "new york city " * 3_000, "en", "", 1)]


@pytest.mark.parametrize("trie_phrases, longest", [(1_000_000, 3), (150, 3), (1_000, 4)])
def test_phrases_equal_brute_force(spark, trie_phrases, longest):
    docs = example(150, 3)
    got = phrases.mine_phrases(spark.createDataFrame(docs, DOCS).repartition(5), least_count=4, phrase_words=longest, top=60,
                               trie_phrases=trie_phrases)
    assert sorted(map(tuple, got.collect())) == sorted(plain_phrases(docs, 4, longest, 60))


def test_more_phrases_take_no_more_passes_over_the_texts(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    def passes(n_phrases):
        docs = spark.createDataFrame([(i, f"a{i} b{i % 7}. " * 5, "en", "", 1) for i in range(n_phrases)], DOCS)
        before = reads.value
        assert phrases.mine_phrases(docs.mapInArrow(read, DOCS), least_count=5, trie_phrases=400).count() == n_phrases
        return (reads.value - before) / n_phrases

    assert passes(300) == passes(30)


def test_trie_holds_each_phrase_once():
    rng = random.Random(2)
    own = sorted({(rng.choice("ab"), " ".join(f"w{int(rng.paretovariate(0.6)) % 900}" for _ in range(size)))
                  for size in (1, 2, 3) for _ in range(3_000)})
    trie = phrases.PhraseTrie.build(pa.array([l for l, _ in own]), pa.array([p for _, p in own]))
    number = {w: i for i, w in enumerate(trie.words.to_pylist())}
    assert len(set(trie.ends)) == len(own)
    for (lang, phrase), end in zip(own, trie.ends):
        state = trie.languages[lang]
        for word in phrase.split(" "):
            for digit in divmod(number[word], trie.width):
                after = trie.base[state] + digit
                assert trie.check[after] == state
                state = after
        assert state == end


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "a b", 3_000_000_000), ("en", "a", 3_000_000_001), ("en", "b", 9_000_000_000), ("en", "", 10**12)]
    got = phrases.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long"), 10).first()
    assert got.score == 10**6 * 3_000_000_000**2 // (3_000_000_001 * 9_000_000_000)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
