"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, data_dir) and returns the rows it keeps; what it
returns is written as Parquet and read back as the next stage's documents.
"""

from pyspark.sql import DataFrame, SparkSession

from chronolake.llm import decontamination, mixing, sharding, shingle_join, toxicity
from chronolake.llm.queries import labelled_domains, read
from chronolake.llm.storage import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not read as toxic."""
    return toxicity.drop_toxic(docs, read(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares three quarters of its five-word runs."""
    return shingle_join.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small domains repeated towards even token totals."""
    return mixing.mix_documents(docs, labelled_domains(spark, data_dir))


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return sharding.shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_domains),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
