"""A quality classifier that lets the most similar labelled documents vote.

A document's features are its runs of three byte classes (see ``perplexity``),
hashed into a fixed number of columns. Latent semantic analysis of the
labelled documents turns them into short vectors. Every document is projected
the same way, its cosine with every labelled vector is computed in blocks,
exactly, and its nearest neighbours vote with their similarity as weight.

The labelled set is a bounded sample with equally many documents per label, so
the broadcast has a fixed size (about 2 MB) whatever the corpus is. Scoring is
an expression on the text column and moves nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulus.llm.perplexity import ORDER, SYMBOLS, grams
from regulus.llm.tables import table
from regulus.llm.words import chunks
from regulus.session import ship_package

#: Labelled documents per label that the classifier is fitted on, at most.
SAMPLE = 1500
COLUMNS = 2048
DIMENSIONS = 64
NEIGHBOURS = 25
THRESHOLD = 0.3

HELD_OUT_OF = 5


def features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row per text: square roots of the shares of its three-symbol runs, hashed into columns."""
    runs = grams(data, bounds) % np.uint32(SYMBOLS ** (ORDER - 1))
    column = (runs * np.uint32(2654435761)) >> np.uint32(32 - COLUMNS.bit_length() + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.bincount(text * COLUMNS + column, minlength=(len(bounds) - 1) * COLUMNS).reshape(-1, COLUMNS)
    return np.sqrt(counts / np.maximum(np.diff(bounds), 1)[:, None]).astype(np.float32)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def fit(texts: list[str], labels: list[int]) -> dict[str, np.ndarray]:
    """The projection, and the labelled vectors with their labels."""
    rows = [features(data, bounds) for data, bounds in chunks(pa.array(texts, pa.string()))]
    matrix = np.concatenate(rows) if rows else np.zeros((0, COLUMNS), np.float32)
    seen_in = (matrix > 0).sum(0)
    weight = np.log((1 + len(matrix)) / (1 + seen_in)).astype(np.float32) + 1
    # The leading eigenvectors of the columns' products are the right singular vectors.
    _, directions = np.linalg.eigh((matrix * weight).T @ (matrix * weight))
    project = weight[:, None] * directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
    return {"project": project, "vectors": _unit(matrix @ project), "labels": np.array(labels, np.float32)}


def vote(model: dict[str, np.ndarray], data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The similarity-weighted share of label 1 among each text's neighbours; a text without any gets one half."""
    n = min(NEIGHBOURS, len(model["labels"]))
    if not n:
        return np.full(len(bounds) - 1, 0.5)
    cosines = _unit(features(data, bounds) @ model["project"]) @ model["vectors"].T
    nearest = np.argpartition(-cosines, n - 1, axis=1)[:, :n]
    near = np.maximum(np.take_along_axis(cosines, nearest, 1), 0).astype(float) ** 8
    return ((near * model["labels"][nearest]).sum(1) + 0.5e-9) / (near.sum(1) + 1e-9)


def scorer(texts: DataFrame, labels: DataFrame):
    """A function of a text column that gives the probability of label 1.

    ``texts`` has ``id`` and ``text``, ``labels`` has ``id`` and ``label``. Learns
    from up to ``SAMPLE`` documents per label, chosen by the hash of their id.
    Rows without a label are ignored, and a null text counts as empty.
    """
    spark = texts.sparkSession
    ship_package(spark)
    chosen = [labels.filter(F.col("label") == label).orderBy(F.xxhash64("id"), "id").limit(SAMPLE) for label in (0, 1)]
    # The sample is bounded, so it can travel to the texts.
    rows = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "text", "label").orderBy("id").collect()
    model = spark.sparkContext.broadcast(fit([row.text for row in rows], [row.label for row in rows]))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [vote(model.value, data, bounds) for data, bounds in chunks(texts)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.float64())

    return score


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are never learnt from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % HELD_OUT_OF == 0


def document_scores(spark: SparkSession, source: str) -> DataFrame:
    """The quality score of every document, learnt from the labels of those that aren't held out."""
    documents = table(spark, source, "documents").select("doc_id", "text")
    labels = table(spark, source, "labels").filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    score = scorer(documents.withColumnRenamed("doc_id", "id"), labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
