import random

import numpy as np
import pytest

from callgrid.llm import language_id as languages

DOCS = "doc_id long, text string, lang string, found string, doc int"
PARTS = {"de": ["ung", "sch", "keit", "ver", "ein"], "fr": ["eau", "tion", "ment", "que", "oi"], "ru": ["ов", "ский", "пере", "ть"]}


def example(n, seed):
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choices(PARTS[lang], k=rng.randint(1, 4)))
    return [(i, " ".join(word(lang) for _ in range(rng.randint(5, 60))) + ".", lang, "x", 1)
            for i in range(n) for lang in [rng.choice(list(PARTS))]]


@pytest.fixture(scope="module")
def model(spark):
    return languages.train_languages(spark.createDataFrame(example(300, 1) + [(1, None, "de", "", 1), (2, "12", "fr", "", 1),
                                                                               (3, "ou", None, "", 1)], DOCS))


def test_held_out_texts_are_recognized(model):
    docs = example(200, 2)
    assert model.languages == ["de", "fr", "ru"]
    assert np.mean([model.predict(text)[0] == lang for _, text, lang, *_ in docs]) > 0.98


def test_unseen_words_back_off_to_shorter_runs(model):
    word = "scheinungverkeitungsch"
    assert word not in model.words and model.predict(word)[0] == "de"
    known = {g for g in model.grams if len(g) == 1}
    assert not known & set("xyz") and model.predict("xxyz x")[1] == pytest.approx(1 / 3)
    runs = [model.grams[g] for g in (" ve", "ver") if g in model.grams]
    assert np.allclose(languages.LanguageModel(model.languages, {}, {" ve": runs[0], "v": runs[0] + 1}).back_off("veq"), runs[0])


def test_texts_without_letters_are_undetermined(spark, model):
    docs = spark.createDataFrame([(1, None, None, "", 1), (2, "", "de", "", 1), (3, "12 _ 3! ² ½", "fr", "", 1),
                                  (3, "tion eau " * 20000, None, "", 1), (3, "tion eau " * 20000, None, "", 1)], DOCS)
    got = docs.select(languages.identify(docs, model).alias("f")).select("f.*").collect()
    assert [r.lang_pred for r in got] == ["und"] * 3 + ["fr"] * 2
    assert [r.score for r in got][:3] == [0, 0, 0]


def test_filter_keeps_rows_whole(spark):
    docs = example(60, 3)
    table = spark.createDataFrame(docs + [(None, "...", None, "x", 1), (None, None, "de", "x", 1)], DOCS)
    kept = languages.keep_identified(table)
    assert kept.columns == table.columns and sorted(map(tuple, kept.collect())) == sorted(docs)


def test_filter_drops_other_languages(spark):
    docs = example(300, 4)
    other = [(1_000 + i, text, None, "x", 1) for i, text in enumerate([
        "Il gatto dorme sul divano mentre la pioggia cade sulla città vecchia", "Dün akşam arkadaşlarımla birlikte güzel bir film izledik",
        "Wczoraj wieczorem poszliśmy do kina i obejrzeliśmy bardzo ciekawy film", "Eilen illalla menimme elokuviin ystävien kanssa"])]
    kept = languages.keep_identified(spark.createDataFrame(docs + other, DOCS))
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {d[0] for d in docs}


def test_empty_table(spark):
    assert languages.keep_identified(spark.createDataFrame([], DOCS)).count() == 0
