import random

import pytest

import corpus_pipeline


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up texts: copies, near copies, insults, benchmark passages and empty rows among clean ones."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices(["lo", "mi", "ka", "ter", "un", "des"], k=rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(rng.randint(40, 300)), "xx", "web", 1) for i in range(300)]
    passage = text(30)
    docs += [(1000 + i, docs[i][1], "xx", "web", 1) for i in range(20)]
    docs += [(2000 + i, text(60) + " grumblefoo snarkwit " + text(20), "xx", "web", 1) for i in range(40)]
    docs += [(3000 + i, text(50) + " " + passage + " " + text(9), "xx", "web", 1) for i in range(10)]
    docs += [(None, None, None, None, None), (4000, "", "xx", None, 0), (4000, "12 34", "xx", None, 5)]
    labels = [(d[0], 1, int(2000 <= d[0] < 3000)) for d in docs[:370] if d[0] % 4]
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", [(1, passage)], "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables).checkpoint()
        ids[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "packing" or docs.columns == columns
    assert not [i for i in ids["toxicity"] if i and 2000 <= i < 3000]
    assert None not in ids["language"] and 4000 not in ids["language"]
    assert len([i for i in ids["near_duplicates"] if i < 20 or 1000 <= i < 1020]) == 20
    assert not [i for i in ids["decontamination"] if i >= 3000]
    assert len(ids["decontamination"]) == 300 and set(ids["packing"]) == set(ids["decontamination"])


def test_run_applies_all_stages(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {"doc_id", "piece", "length", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.select("doc_id").distinct().count() == 300
