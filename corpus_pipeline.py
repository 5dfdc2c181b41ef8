"""From raw documents to training shards, one operator after another.

Each stage takes the documents that the stage before it kept and returns those it
keeps, with the same columns; the last adds their shard.  Stages are written as Parquet
under the shared checkpoint folder and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pinglake.llm.common import read_table
from pinglake.llm.decontaminate import remove_contaminated
from pinglake.llm.language import keep_identified
from pinglake.llm.mixing import mix
from pinglake.llm.sharding import shard
from pinglake.llm.simhash import keep_one_of_each
from pinglake.session import land

#: The least number of shards, and the text that one should hold once there are more.
SHARDS = 8
SHARD_BYTES = 1 << 30


def tell_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language that can be told: null texts and those without a letter.

    Repeated rows are judged alike.  Without any language label only those are dropped.
    """
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Null and wordless texts are near duplicates of each other; of repeated rows one stays.
    """
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    Null texts hold none, and repeated rows are judged alike.  An empty benchmark drops nothing.
    """
    return remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source's documents as often as its weight asks.

    A null source is one of its own.  Null and empty texts have no words, so they take nothing
    from a source's share; repeated rows are documents of their own.
    """
    return mix(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document its shard; an input column ``shard`` is replaced.

    Equal texts, nulls among them, share a shard.
    """
    dealt = shard(docs, SHARDS, SHARD_BYTES)
    return dealt.select(*[dealt["row"][c].alias(c) for c in docs.columns if c.lower() != "shard"], "shard")


STAGES = [
    ("language", tell_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, root), f"stage-{name.replace(' ', '-')}")
    return docs
