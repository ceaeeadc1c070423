import random
import re

from callgrid.llm import licences

SHORT = {name: [t for t in texts if len(t) < 100] for name, texts in licences.NOTICES.items()}


def word_pairs(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return list(zip(words, words[1:]))


def plain_notices(rows):
    """The best of all passages of each text, which holds one notice at most."""
    templates = [(name, set(word_pairs(t))) for name, texts in SHORT.items() for t in texts]
    for doc_id, text, *_ in rows:
        pairs, scores = word_pairs(text or ""), set()
        for name, template in templates if set(pairs) & set().union(*(t for _, t in templates)) else ():
            for start in range(len(pairs)):
                for end in range(start + 1, len(pairs) + 1):
                    own = set(pairs[start:end])
                    scores.add((2 * len(own & template) / (len(own) + len(template)), name))
        for score, name in scores:
            if score >= 0.8 and score == max(scores)[0]:
                yield doc_id, text.startswith("Intro") + 0, name, round(score, 9)


def test_matches_equal_brute_force(spark):
    rng = random.Random(2)
    notices = [t for texts in SHORT.values() for t in texts]
    docs = [(None, None, 1), (1, "", 1), (2, "one", 1), (3, "word " * 50000, 1), (4, notices[0], 1), (4, notices[0], 1)]
    for i in range(200):
        words = rng.choice(notices).upper().split()
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = rng.choice([[], ["other"], ["the", "the"]])
        docs.append((10 + i, "Intro line.\n# " + " ".join(words + ["extra"] * rng.randint(0, 3)) + "!\n\nthe end", 1))
    got = licences.find_notices(spark.createDataFrame(docs, "doc_id long, text string, line int"), notices=SHORT).collect()
    assert sorted((r.doc_id, r.line, r.licence, round(r.similarity, 9)) for r in got) == sorted(plain_notices(docs))
    assert len(got) > 50


def test_full_texts_and_notices_within_text(spark):
    """The texts around the licences are made up for the test."""
    read = lambda name: licences.files("callgrid.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")
    mit, header = read("MIT").strip(), licences.NOTICES["Apache-2.0"][1].split()
    docs = [(1, f"Two parts.\n{mit}\n{mit}"), (2, "Some code. " + " ".join(mit.split()) + " More prose."),
            (3, "\n".join("# " + " ".join(header[i:i + 9]) for i in range(0, len(header), 9))),
            (4, "We share it. Licensed under the MIT License or licensed under the Apache License, Version 2.0. Enjoy."),
            (5, read("BSD-3-Clause")), (6, read("GPL-3.0")), (7, read("GPL-2.0"))]
    rows = licences.find_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    found = lambda n: sorted((r.line, r.licence) for r in rows if r.doc_id == n)
    assert found(1) == [(1, "MIT"), (2 + mit.count("\n"), "MIT")]
    assert found(2) == [(0, "MIT")] and found(3) == [(0, "Apache-2.0")]
    assert found(4) == [(0, "Apache-2.0"), (0, "MIT")]
    assert {name for _, name in found(5)} == {"BSD-3-Clause"}
    assert "GPL-3.0" in {name for _, name in found(6)} and "GPL-2.0" in {name for _, name in found(7)}


def test_lines_that_just_reach_the_threshold(spark):
    docs = spark.createDataFrame([(1, "CC BY-NC 4.0\nCC BY-SA 4.0")], "doc_id long, text string")
    assert sorted(map(tuple, licences.find_notices(docs).collect())) == [(1, 0, "CC-BY-NC-4.0", 0.8), (1, 1, "CC-BY-SA-4.0", 0.8)]


def test_only_the_most_similar_licence(spark):
    text = "This work is licensed under the GNU General Public License, version "
    docs = spark.createDataFrame([(1, text + "3."), (2, text + "2."), (3, text)], "doc_id long, text string")
    rows = sorted((r.doc_id, r.licence) for r in licences.find_notices(docs).collect())
    assert rows == [(1, "GPL-3.0"), (2, "GPL-2.0"), (3, "GPL-2.0"), (3, "GPL-3.0")]


def test_empty_table(spark):
    assert licences.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
