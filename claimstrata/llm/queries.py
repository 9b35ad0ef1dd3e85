"""Queries that apply the corpus operators, with production settings, to the tables in a data directory.

The directory contains `documents`, `labels`, `benchmark`, `pages` and `embeddings`, each stored as `NAME.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    raise_error,
    sha2,
    size,
    sort_array,
    substring_index,
    when,
)

from claimstrata.llm.decontamination import Benchmark
from claimstrata.llm.language_id import LanguageIdentifier
from claimstrata.llm.language_model import NgramModel
from claimstrata.llm.licenses import scan_licenses
from claimstrata.llm.mixing import mix_sources, temperature_weights
from claimstrata.llm.near_duplicates import duplicate_groups
from claimstrata.llm.quality import QualityClassifier
from claimstrata.llm.token_counts import TokenCache, tokenizer_path
from claimstrata.llm.top_k import quantize, top_k_products
from claimstrata.llm.warc import (
    ORIGINAL_ID_FIELD,
    PAGE_ID_FIELD,
    read_archives,
    write_archives,
)
from claimstrata.sources.filesystem import Location
from claimstrata.sources.inputs import input_path
from claimstrata.sources.scratch import ScratchDir

MIXING_BLOCK_ROWS = 4
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512

_MIN_BYTES_PER_TASK = 2**20
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file that would otherwise be processed by one task."""
    location = Location(spark, input_path(data_dir, "documents"))
    docs = spark.read.parquet(location.path)
    status = location.file_system.getFileStatus(location.hadoop_path)
    n_partitions = min(
        status.getLen() // _MIN_BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    is_single_row_group = status.isFile() and status.getLen() <= _ROW_GROUP_BYTES
    return (
        docs.repartition(n_partitions)
        if is_single_row_group and n_partitions > 1
        else docs
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for fold membership based on the CRC-32 of `doc_id`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licence, if any, and the matching lines."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a bigram model trained on the corpus with one seventh held out."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = NgramModel.fit(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    return duplicate_groups(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, holding out one fifth of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document and its spans, holding out one third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to a scratch directory and read the records back. Corrupt records raise an error."""
    archive_dir = ScratchDir(spark).path
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    content_length = col("http_headers")["content-length"].cast("long")
    corruption_error = raise_error(concat_ws(": ", "path", "offset", "damage"))
    return read_archives(spark, archive_dir).select(
        headers[PAGE_ID_FIELD.lower()].cast("long").alias("page_id"),
        when(is_revisit, content_length)
        .otherwise(octet_length("payload"))
        .alias("payload_bytes"),
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        coalesce("record_type", corruption_error).alias("record_type"),
        headers[ORIGINAL_ID_FIELD.lower()].cast("long").alias("refers_to"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination by overlapping words and matched benchmark items."""
    scanned = Benchmark(read_table(spark, data_dir, "benchmark")).scan(
        read_documents(spark, data_dir)
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product after quantisation."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding").alias("vector")
    )
    return top_k_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training order that weights each source by the square root of its size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, temperature_weights(docs), block_rows=MIXING_BLOCK_ROWS)


def token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. Without `cache_dir`, use an empty cache in a scratch directory."""
    cache = TokenCache(
        spark, cache_dir or ScratchDir(spark).path, tokenizer_path(TOKENIZER_FILE)
    )
    counts = cache.count(read_documents(spark, data_dir))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)
