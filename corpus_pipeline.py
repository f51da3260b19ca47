"""Turn the documents of a data folder into padded training batches, one cleaning step after another.

Each stage takes all rows that the one before it kept, and its result is
written before the next begins, so a lost executor never undoes a stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.llm.benchmark_overlap import WINDOW, benchmark_overlap
from kinetiq.llm.length_buckets import length_buckets
from kinetiq.llm.ngram_join import ngram_join
from kinetiq.llm.queries import word_tokens
from kinetiq.llm.repeated_passages import without_repeated_passages
from kinetiq.llm.tables import row_key, rows_with_keys, rows_without_keys, settled, stored
from kinetiq.llm.toxicity import fit_toxicity, toxicity
from kinetiq.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5, by a model trained on the labelled ones."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    places = [f"column{i}" for i in range(len(docs.columns))]  # so that a column "score" of the documents stays apart
    scored = toxicity(docs.toDF(*places), model, keep=tuple(places), text=places[docs.columns.index("text")])
    return scored.where("score < 0.5").drop("score").toDF(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group that shares 80 % of its five-word shingles.

    Documents without words are equal to nothing and stay. Of repeated rows one stays.
    """
    found = stored(ngram_join(docs, size=5, threshold=0.8), "near-duplicates")
    full = found.where("n_shingles > 0")
    kept = full.groupBy("component_set").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("one"))
    extra = full.select("row_key").distinct().join(kept.select("one.row_key"), "row_key", "left_anti")
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    once = full.groupBy("row_key").count().where("count > 1").select(F.col("row_key").alias("_key"))
    left = rows_without_keys(keyed, extra.withColumnRenamed("row_key", "_key"), "_key")
    repeated = rows_with_keys(left, once, "_key").dropDuplicates(["_key"])
    return rows_without_keys(left, once, "_key").unionByName(repeated.select(left.columns)).drop("_key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words and more that another document has too; one occurrence stays."""
    return without_repeated_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item; shorter items drop nothing."""
    keyed = docs.withColumn("_key", row_key("doc_id", "text"))
    found = benchmark_overlap(keyed, read_table(spark, sf_dir, "benchmark"), keep=("_key",))
    long = F.exists("spans", lambda s: s.end - s.start >= WINDOW)
    hit = stored(found.where(long).select("_key").distinct(), "contaminated")
    return rows_without_keys(keyed, hit, "_key").drop("_key")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document's place in padded training batches."""
    return length_buckets(docs, word_tokens())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(spark, partial(stage, spark, docs, sf_dir), f"corpus-{name}")
    return docs
