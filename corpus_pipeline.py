"""From raw documents to a sharded training corpus.

``STAGES`` names the steps in order.  Each takes the session, the documents that
the step before kept, and the folder with the other tables; each but the last
returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import decontamination, mixing, quality, sharding, simhash
from cohortlens.llm.common import corpus_table
from cohortlens.llm.queries import MIN_QUALITY, QUALITY_SHRINKAGE, SHARDS
from cohortlens.session import fresh_path


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out junk, as the quality classifier sees it."""
    labels = corpus_table(spark, sf_dir, "labels").filter(~quality.held_out(F.col("doc_id")))
    return quality.drop_low_quality(docs, labels, MIN_QUALITY, QUALITY_SHRINKAGE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out all but one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    return decontamination.drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    return mixing.mixed_rows(mixing.mix_sources(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
