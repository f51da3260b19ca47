"""The corpus operators applied to the tables of a data folder, with production settings.

Every function takes (spark, data folder), works on whole tables and whole
texts, and returns one row per document, vector or item unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinetiq.llm.balanced_shards import balanced_shards
from kinetiq.llm.benchmark_overlap import benchmark_overlap
from kinetiq.llm.language_id import fit_languages, language
from kinetiq.llm.length_buckets import length_buckets
from kinetiq.llm.ngram_join import ngram_join
from kinetiq.llm.ranked_search import ranked_search
from kinetiq.llm.tables import row_key, settled, stored
from kinetiq.llm.token_alignment import link_counts, token_alignment, usual_links
from kinetiq.llm.token_store import write_token_store
from kinetiq.llm.toxicity import fit_toxicity, toxicity
from kinetiq.llm.vector_dedup import vector_duplicates
from kinetiq.llm.vector_search import vector_search
from kinetiq.llm.words import NON_SPACE
from kinetiq.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in 10-word passages of benchmark items.

    ``items_sha256`` is the digest of the comma-joined ids of those items, so
    that runs can be compared without listing them.
    """
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the size of its set of 4-word shingles and its near-duplicate component (Jaccard >= 0.85)."""
    found = ngram_join(read_table(spark, data_dir, "documents"), size=4, threshold=0.85, word_bytes=NON_SPACE)
    return found.select("doc_id", "n_shingles", "component_id")


def _fold(folds: int, fold: int) -> Column:
    """Whether a row's id falls into ``fold``; a null id falls into none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its predicted language and the probability; a quarter of the ids never trains the model."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~_fold(4, 2)))
    return language(documents, model).select("doc_id", _fold(4, 2).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document a toxicity score and the decision at 0.5; a fifth of the ids never trains the model."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(documents, read_table(spark, data_dir, "labels").where(~_fold(5, 0)))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return toxicity(documents, model).select("doc_id", _fold(5, 0).alias("held_out"), "score", predicted)


def word_tokens() -> Column:
    """Tokens of ``text`` for packing: its white-space words and an end token."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)) + 1


def document_length_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its place in padded training batches; tokens are white-space words and an end token."""
    return length_buckets(read_table(spark, data_dir, "documents"), word_tokens())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its place in 24 shards of equal row counts, with copies of a text kept together."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("same_text")
    )
    return balanced_shards(documents, "same_text", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a keyed store, read every document back by its key and sum up what came.

    The tokenizer is ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    store, keys = write_token_store(read_table(spark, data_dir, "documents"), tokenizer, end_id=1)
    n_tokens = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return store.read(keys).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding how many others it links with at a cosine of 0.9, and its component."""
    return vector_duplicates(read_table(spark, data_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every embedding whose id is divisible by 50, the 5 others with the largest inner products."""
    return vector_search(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every benchmark item, the 50 documents that match its words best."""
    return ranked_search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=50)


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document how the tokens of two tokenizers align, and how usual its links are in the corpus.

    ``groups_sha256`` is the digest of the written groups, so that runs can be
    compared without listing them. The tokenizers are ``byte_bpe_50k.json`` and
    ``piece_bpe_32k.model`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = token_alignment(read_table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-documents")
    found = usual_links(aligned, link_counts(aligned))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
