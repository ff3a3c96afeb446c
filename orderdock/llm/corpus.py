"""Corpus table schemas and the shared rule for deduplicating documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdock.session import configure

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        configure(spark).read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep the full row with the lexicographically greatest text for each non-null ``doc_id``.

    The duplicate check reads only the ids, so full rows aren't shuffled when ids are unique.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("bigint")).where(
        "doc_id IS NOT NULL"
    )
    if docs.groupBy("doc_id").count().where("count > 1").count() == 0:
        return docs
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("chosen")
    return docs.groupBy("doc_id").agg(max_row).select("chosen.*")


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null text with '' and deduplicate by id."""
    return deduplicate_documents(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
    )
