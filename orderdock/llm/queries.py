"""Corpus operators configured with production settings, run on the tables in a dataset directory."""

from __future__ import annotations

from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderdock.llm.arrays import lengths_to_offsets
from orderdock.llm.corpus import read_corpus_table
from orderdock.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from orderdock.llm.near_dedup import cluster_near_duplicates
from orderdock.llm.packing import pack_documents
from orderdock.llm.quality import QualityClassifier
from orderdock.llm.sharding import ROW_SIZE_EXPR, write_shards
from orderdock.llm.substring_dedup import remove_repeated_passages
from orderdock.llm.suffix_dedup import remove_repeated_bytes
from orderdock.llm.tasks import Columns, batch_column
from orderdock.llm.token_files import TokenFiles
from orderdock.llm.url_filter import (
    UrlClassifier,
    UrlRule,
    classify_urls,
    label_by_host_words,
)
from orderdock.sources.scratch import scratch_folder

# Hold out 20% of the labels from training so the classifier can be evaluated.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"

# Favor recall: dropping a good document is worse than keeping a borderline one.
MIN_QUALITY_SCORE = 0.3

STORED_END_ID = 2
PACKED_END_ID = 1

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 400 bytes and return per-document statistics."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% similarity threshold on word bigrams."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, shingle_words=2, percent=80)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return build_contamination_report(docs, find_benchmark_matches(docs, benchmark))


def token_id_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    files = TokenFiles.write(docs, scratch_folder(spark, "tokens"), STORED_END_ID)
    checksum = batch_column(spark, _checksums, "crc32 bigint", "ids")["crc32"]
    return files.documents().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first, and return per-document statistics."""
    docs = read_corpus_table(spark, data_dir, "documents")
    single_spaced = r"trim(regexp_replace(coalesce(text, ''), '(?! \\S)\\s+', ' '))"
    return remove_repeated_passages(docs, min_words=20).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({single_spaced}, 256) AS kept_sha256"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = train_quality_classifier(spark, data_dir).score(docs)
    return scored_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its matching URL rule, falling back to a tree-based abuse model."""
    pages = read_corpus_table(spark, data_dir, "pages")
    classified_df = classify_urls(
        pages, URL_RULES, UrlClassifier.fit(label_by_host_words(pages))
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_documents(docs, PACKED_END_ID, capacity=2048)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 24 row-balanced shards clustered by language, source and length, and list the rows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = f"{scratch_folder(spark, 'shards')}/documents"
    return write_shards(
        docs, path, 24, ["lang", "source", "n_chars"], "rows"
    ).selectExpr(
        "doc_id",
        f"{ROW_SIZE_EXPR} AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train the quality classifier on the dataset's labels, excluding the holdout set."""
    docs, labels = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "labels")
    )
    return QualityClassifier.fit(docs, labels.where(f"NOT ({HELD_OUT})"))


def _checksums(ids: pa.Array) -> Columns:
    values = ids.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy()).tolist()
    return [[crc32(values[start:end]) for start, end in pairwise(offsets)]]
