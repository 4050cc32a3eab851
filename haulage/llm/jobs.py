"""Corpus jobs over a folder of tables: ``job(spark, tables_dir)``.

``tables_dir`` holds ``documents.parquet``, ``embeddings.parquet``,
``pages.parquet``, ``benchmark.parquet`` and ``labels.parquet``. Every job
reads its whole tables and returns one row per item with short result columns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulage import config
from haulage.llm import (
    alignment,
    decontamination,
    embedding_dedup,
    jaccard_join,
    lexical_search,
    license_scan,
    mixing,
    packing,
    passage_dedup,
    quality,
    sharding,
    token_files,
    url_filter,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose 5-word shingle sets are at least 75 % alike."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.write_shards(docs, shards).select(
        "doc_id",
        F.coalesce(F.octet_length("text") + 16, F.lit(16)).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of("doc_id", shards + 1, 17).alias("grown_shard"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a 10-word passage of a benchmark item."""
    found = decontamination.find_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a compressed token file and read it back."""
    path = config.new_run_dir(spark, "corpus-tokens")
    token_files.write_token_file(_table(spark, tables_dir, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases in every document, and the licenses that its text points to."""
    found = license_scan.find_notices(_table(spark, tables_dir, "documents"))
    templates = license_scan.PHRASES + license_scan.NOTICES
    label = F.array(*[F.lit(t.label) for t in templates])[F.col("template")]
    phrase = F.col("template") < len(license_scan.PHRASES)

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(labels)))

    return found.groupBy("doc_id").agg(
        F.max(F.when(F.col("template").isNull(), F.col("first_word"))).alias("n_words"),
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"),
        joined(F.when(phrase, label)).alias("base_labels"),
        joined(label).alias("labels"),
        F.coalesce(F.max(F.when(F.col("template").isNotNull(), F.col("share"))), F.lit(0.0)).alias("score"),
    )


#: Written rules for page URLs: verdict, host and path.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's URL.

    Rules are mined from the labels of the documents that pages show; the
    number in a page's path is its document's id.
    """
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    verdict = F.when(F.expr("quality = 0 or toxic = 1"), "block").otherwise("allow")
    labels = _table(spark, tables_dir, "labels").select("doc_id", verdict.alias("verdict"))
    shown = pages.withColumn("doc_id", F.regexp_extract(F.coalesce("url", F.lit("")), r"/([0-9]{1,18})\b", 1).try_cast("long"))
    rules = url_filter.mine_rules(shown.join(labels, "doc_id").select("url", "verdict"))
    return url_filter.judge_urls(pages, URL_RULES, rules).drop("url")


def kept_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps, with their probability of being unwanted."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return quality.judge_documents(docs, labels).where("keep").drop("keep")


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.98 or more under one label."""
    return embedding_dedup.near_vectors(_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every occurrence of a passage that stands in two or more documents."""
    return passage_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mixture takes of every document, with sources weighing 1, 2, 3, 1, 2, 3 and so on by name."""
    docs = _table(spark, tables_dir, "documents")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = docs.select("source").distinct().select("source", ((F.row_number().over(by_name) - 1) % 3 + 1).alias("weight"))
    return mixing.mix_sources(docs, weights).select("doc_id", "size", "source_size", "target", "taken")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    index, n_docs = lexical_search.build_index(_table(spark, tables_dir, "documents"))
    return lexical_search.search(index, n_docs, _table(spark, tables_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    docs = _table(spark, tables_dir, "documents")
    return alignment.align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")).drop("pairs")
