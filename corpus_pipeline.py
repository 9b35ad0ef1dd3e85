"""Build an ordered training corpus from raw documents: filter by language and quality, deduplicate, decontaminate, mix.

Each stage consumes the previous stage's output. All but the last return the document columns unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from claimstrata.llm.decontamination import Benchmark
from claimstrata.llm.language_id import LanguageIdentifier
from claimstrata.llm.mixing import mix_sources, temperature_weights
from claimstrata.llm.near_duplicates import drop_near_duplicates
from claimstrata.llm.quality import QualityClassifier
from claimstrata.llm.queries import MIXING_BLOCK_ROWS, read_documents, read_table
from claimstrata.sources.filesystem import Document, Location
from claimstrata.sources.scratch import ScratchDir, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one of the corpus languages.

    A missing `lang` does not cause a document to be dropped. If no document has one, there is nothing to train on
    and all are kept.
    """
    identifier = LanguageIdentifier.fit(docs)
    return identifier.keep(docs) if identifier.languages else docs


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on `labels`. If there are no labels, all are kept."""
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Rows with no ID or no words are not deduplicated."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a `benchmark` item. Null and empty texts are kept."""
    return Benchmark(read_table(spark, sf_dir, "benchmark")).drop_contaminated(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources, upsample small ones, and add each row's `position` in the training order.

    Weights are proportional to the square root of source size. Rows without a source are treated as a separate source.
    """
    return mix_sources(docs, temperature_weights(docs), block_rows=MIXING_BLOCK_ROWS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`. Each output is materialized in shared storage until the next one is written."""
    docs = read_documents(spark, sf_dir)
    previous_scratch = ScratchDir(spark)
    for _, stage in STAGES:
        current_scratch = ScratchDir(spark)
        with previous_scratch:
            docs = current_scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = current_scratch
    return docs


def run_into(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    """Like `run`, but keep every output under `folder` so an interrupted run resumes after its last completed stage.

    `report.json` in that folder records each completed stage's table, document count and text size in bytes.
    Every attempt writes a new table, so nothing is overwritten. The input must not change between attempts.

    Raises:
        ValueError: `folder` contains a run for a different input directory.
    """
    report = Document(spark, f"{folder}/report.json")
    source = Location(spark, sf_dir).uri
    state = {"source": source, "stages": {}} | report.read()
    if state["source"] != source:
        raise ValueError(
            f"{folder} holds a run over {state['source']}; take a new folder for {source}."
        )
    docs = read_documents(spark, sf_dir)
    completed_stages = state["stages"]
    metric_exprs = {
        "documents": count("*"),
        "text_bytes": coalesce(F.sum(octet_length("text")), lit(0)),
    }
    for name, stage in STAGES:
        if name not in completed_stages:
            table = f"{name}-{uuid.uuid4().hex}"
            _, metrics = store(
                stage(spark, docs, sf_dir), f"{folder}/{table}", **metric_exprs
            )
            completed_stages[name] = {"table": table, **metrics}
            report.write(state)
        docs = spark.read.parquet(f"{folder}/{completed_stages[name]['table']}")
    return docs
