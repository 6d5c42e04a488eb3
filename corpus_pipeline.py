"""From raw documents to packed training sequences.

Five stages, each on all that the one before kept: toxic texts go, then exact
copies, then all but one of each group of similar texts; the sources are mixed
to their target weights, and the result is packed into sequences.  Every stage's
result is written to the folder that the cluster shares, so a stopped run costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from inscribe.llm.exact import drop_duplicates
from inscribe.llm.mixture import mix_sources
from inscribe.llm.packing import pack
from inscribe.llm.similar import keep_one_of_each
from inscribe.llm.toxic_spans import drop_toxic, toxicity_model
from inscribe.sources.stored import written


def without_toxic_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that a model learned from the ``labels`` table takes for clean."""
    return drop_toxic(docs, toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each text, white space apart."""
    return drop_duplicates(docs)


def without_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group whose sets of five-word runs agree by at least 80 percent."""
    return keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows repeated or left out so that the sources meet their targets."""
    return mix_sources(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact duplicates", without_copies),
    ("similar texts", without_similar_texts),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
