"""Filter, deduplicate, decontaminate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

``DATA_DIR`` contains ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads the
previous stage's output and writes its own before the next one starts. Nulls and duplicate ids are
handled as described in ``orderdock.llm``, and columns outside the ``documents`` schema are dropped.
"""

from __future__ import annotations

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdock import build_session, configure
from orderdock.llm.corpus import read_corpus_table, deduplicate_documents
from orderdock.llm.decontamination import decontaminate
from orderdock.llm.near_dedup import cluster_near_duplicates
from orderdock.llm.packing import pack_documents
from orderdock.llm.queries import (
    MIN_QUALITY_SCORE,
    PACKED_END_ID,
    train_quality_classifier,
)
from orderdock.llm.substring_dedup import remove_repeated_passages
from orderdock.sources.files import Folder
from orderdock.sources.scratch import scratch_folder, scratch_scope

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the dataset's labels and drop low-scoring documents."""
    scored = train_quality_classifier(spark, sf_dir).score(docs.select(COLUMNS))
    return scored.where(F.col("score") >= MIN_QUALITY_SCORE).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's lowest id."""
    configure(spark)
    docs = deduplicate_documents(docs.select(COLUMNS))
    duplicates = cluster_near_duplicates(docs, shingle_words=5, percent=80).where(
        "NOT kept"
    )
    return docs.join(duplicates, "doc_id", "left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each 20-word span. Drop documents that lose all words."""
    configure(spark)
    deduplicated = remove_repeated_passages(docs.select(COLUMNS), min_words=20)
    return (
        deduplicated.where("n_removed = 0 OR n_removed < n_words")
        .withColumn("n_chars", F.expr("IF(n_removed > 0, length(text), n_chars)"))
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the dataset's benchmark."""
    return decontaminate(
        docs.select(COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 2,048-token sequence."""
    configure(spark)
    return pack_documents(docs, PACKED_END_ID, 2048).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset at ``sf_dir`` and return the packed chunks.

    Each stage writes a directory under ``output_dir``, which defaults to shared scratch space.
    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output = Folder(spark, output_dir or scratch_folder(spark, "corpus"))
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not output.exists(name):
            with scratch_scope():
                temp_name = f"_{name}-{uuid4().hex}"
                stage(spark, docs, sf_dir).write.parquet(
                    output.path(temp_name), compression="zstd"
                )
                output.rename(temp_name, name)
        docs = spark.read.parquet(output.path(name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
