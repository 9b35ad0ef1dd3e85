"""Text quality classification using pooled random-indexing vectors and a small calibrated neural network."""

from __future__ import annotations

from dataclasses import astuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from claimstrata.llm.frames import rows_where, expand_struct
from claimstrata.llm.model_files import load_arrays, save_arrays
from claimstrata.llm.network import Network
from claimstrata.llm.random_indexing import RandomIndexing, WordVectors
from claimstrata.llm.tasks import Columns, as_matrix, matrix_rows, per_text

_LAYERS = ("hidden", "hidden_bias", "output", "output_bias")


class QualityClassifier:
    """Predicts the probability that a document is high quality, based on its text alone."""

    def __init__(self, vectors: Broadcast[WordVectors], network: Network) -> None:
        self._vectors, self.network = vectors, network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = 20_000,
        indexing: RandomIndexing = RandomIndexing(),
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "quality",
    ) -> QualityClassifier:
        """Fit word vectors on all of `docs` and train the network on at most `sample_rows` labelled documents.

        Sampling uses a hash of the id, so it doesn't depend on partitioning. Labels other than 0 and 1, and labels
        with null or unknown ids, are ignored. Labels are deduplicated by id, keeping the lowest. If either class is
        missing, every text gets the same score, which is 0.5 if there are no training examples at all.
        """
        spark = docs.sparkSession
        vectors = spark.sparkContext.broadcast(indexing.fit(docs, text_col))
        texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
        sampled_labels = (
            labels.select(
                col(id_col).alias("id"), col(label_col).cast("int").alias("label")
            )
            .filter("label IN (0, 1)")
            .groupBy("id")
            .agg(F.min("label").alias("label"))
            .join(texts.select("id").distinct(), "id")
            .orderBy(xxhash64("id"), "id")
            .limit(sample_rows)
        )
        pooled = per_text(
            spark,
            "text",
            lambda chunk: [matrix_rows(vectors.value.pool(chunk))],
            "inputs array<double>",
        )
        examples = (
            texts.join(broadcast(sampled_labels), "id")
            .select("id", "label", pooled["inputs"].alias("inputs"))
            .groupBy("id", "label")
            .agg(F.min("inputs").alias("inputs"))
            .toArrow()
            .sort_by("id")
        )
        inputs = as_matrix(examples["inputs"]).reshape(
            len(examples), vectors.value.width
        )
        return cls(
            vectors,
            Network.fit(inputs, examples["label"].to_numpy(), seed=indexing.seed),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier from a file written by `save`."""
        arrays = load_arrays(spark, path)
        vectors = WordVectors(
            RandomIndexing(*arrays["indexing"].tolist()), arrays["table"]
        )
        weights = tuple(arrays[name] for name in _LAYERS)
        network = Network(
            arrays["centre"], arrays["scale"], weights, float(arrays["temperature"])
        )
        return cls(spark.sparkContext.broadcast(vectors), network)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new file so that a later application can score an unlabelled corpus."""
        vectors = self._vectors.value
        network = self.network
        save_arrays(
            spark,
            path,
            indexing=astuple(vectors.indexing),
            table=vectors.table,
            centre=network.centre,
            scale=network.scale,
            temperature=network.temperature,
            **dict(zip(_LAYERS, network.weights, strict=True)),
        )

    def score(
        self, docs: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Add `score` and `predicted` (1 if `score >= threshold`, else 0) to every row, without a shuffle.

        Existing columns with these names are replaced. Null, empty and blank texts are all scored as having no words.
        """
        return expand_struct(docs, self._rating(docs, threshold, text_col))

    def keep_good(
        self, docs: DataFrame, threshold: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, leaving their columns unchanged."""
        return rows_where(
            docs,
            self._rating(docs, threshold, text_col),
            lambda result: result["predicted"] == 1,
        )

    def _rating(self, docs: DataFrame, threshold: float, text_col: str) -> Column:
        vectors, network = self._vectors, self.network

        def score_chunk(texts: pa.Array) -> Columns:
            scores = network.probabilities(vectors.value.pool(texts))
            return scores, (scores >= threshold).astype(np.int32)

        return per_text(
            docs.sparkSession, text_col, score_chunk, "score double, predicted int"
        )
