"""From raw documents to training shards.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the same columns; the last adds each document's ``shard``. ``run`` applies them
in order to the table ``documents`` and stores every stage's result as Parquet, so a
stage starts from files and not from the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricepanel.llm.decontamination import clean_documents
from pricepanel.llm.mixing import mixed_documents
from pricepanel.llm.near_duplicates import one_per_group
from pricepanel.llm.sharding import with_shard
from pricepanel.llm.tables import read_table, saved
from pricepanel.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents scored as toxic go."""
    return without_toxic(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return one_per_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark text go."""
    return clean_documents(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sources are brought to their target sizes; documents may be left out or repeated."""
    return mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document gets one of eight shards of equal row counts."""
    return with_shard(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_text", drop_benchmark_text),
    ("mix_sources", mix_sources),
    ("assign_shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name)
    return docs
