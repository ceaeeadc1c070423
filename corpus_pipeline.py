"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  The filters drop toxic
documents, texts in no known language, all but one of each group of near
duplicates, and documents with benchmark passages; the rest is tokenized and
packed.  Stages are written as Parquet and read again, so a lost executor
costs part of one stage only.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from callgrid.llm.common import checkpoint_dir, read_table
from callgrid.llm.decontamination import drop_contaminated
from callgrid.llm.language_id import keep_identified
from callgrid.llm.packing import VOCABULARY, packed_pieces
from callgrid.llm.simhash_dedup import keep_one_of_each_group
from callgrid.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; every stage's rows stay in the checkpoint folder."""
    docs, folder = read_table(spark, data_dir, "documents"), f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
