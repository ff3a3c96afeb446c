"""Validate corpus queries against spec SQL, brute-force references or held-out labels."""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderdock.llm import queries
from orderdock.llm.corpus import TABLES
from orderdock.registry import read_spec_sql
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import (
    Dataset,
    assert_same_rows,
    collect_dicts,
    group_by,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    """Copy the dataset's corpus tables, appending edge-case texts to the documents table."""
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / os.environ.get(
        "TEST_CORPUS", "sf0.001"
    )
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLES}
    edge_case_rows = [
        {"doc_id": 10**9 + n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = tables["documents"]
    output_dir = tmp_path_factory.mktemp("corpus")
    tables["documents"] = pa.concat_tables(
        [docs, pa.Table.from_pylist(edge_case_rows, docs.schema)]
    )
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return Dataset(output_dir)


@pytest.fixture(scope="module")
def texts(data):
    return dict(sorted((row["doc_id"], row["text"] or "") for row in data["documents"]))


def get_schema_ddl(df):
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def checksum(token_ids):
    return crc32(np.array(token_ids, "<u4"))


@pytest.mark.parametrize("query", [queries.minhash_near_dedup, queries.substring_dedup])
def test_query_matches_spec_sql(spark, data, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data.path}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(read_spec_sql(query)).to_arrow_table()
    result = query(spark, data.path).toArrow()
    assert (result.column_names, result.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(result, expected.to_pylist())


def test_suffix_array_dedup(spark, data, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = []
    for doc_id, repeat_mask in brute_force.compute_repeat_masks(
        encoded, 400, keep_first=False
    ).items():
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(encoded[doc_id], repeat_mask)
            if not is_removed
        )
        span_count = len(brute_force.runs(repeat_mask))
        expected.append(
            (
                doc_id,
                len(repeat_mask),
                sum(repeat_mask),
                span_count,
                sha256(retained_bytes).hexdigest(),
            )
        )
    result_df = queries.suffix_array_dedup(spark, data.path)
    assert collect_sorted_tuples(result_df) == expected
    assert get_schema_ddl(result_df) == (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )


def test_benchmark_decontamination(spark, data, texts):
    benchmark_items = [
        brute_force.normalise_text(row["text"]) for row in data["benchmark"]
    ]
    normalised_texts = {
        doc_id: brute_force.normalise_text(text) for doc_id, text in texts.items()
    }
    match_counts = {
        doc_id: sum(item in text for item in benchmark_items)
        for doc_id, text in normalised_texts.items()
    }
    result_df = queries.benchmark_decontamination(spark, data.path)
    actual = collect_sorted_tuples(result_df, "doc_id", "contaminated", "n_items")
    assert any(match_counts.values()) and actual == [
        (d, n > 0, n) for d, n in match_counts.items()
    ]


def test_token_id_output(spark, data, texts):
    token_ids = brute_force.tokenize_texts(texts, 2)
    start_offsets = accumulate(map(len, token_ids.values()), initial=0)
    result_df = queries.token_id_output(spark, data.path)
    assert collect_sorted_tuples(result_df) == [
        (d, s, len(token_ids[d]), checksum(token_ids[d]))
        for d, s in zip(token_ids, start_offsets)
    ]
    assert (
        get_schema_ddl(result_df)
        == "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def test_quality_classifier(spark, data, texts):
    result_df = queries.quality_classifier(spark, data.path)
    assert (
        get_schema_ddl(result_df)
        == "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = collect_sorted_tuples(result_df)
    assert [row[:2] for row in rows] == [
        (d, crc32(str(d).encode()) % 5 == 0) for d in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    held_out_predictions = {
        doc_id: predicted for doc_id, held_out, _, predicted in rows if held_out
    }
    labelled_rows = [
        r
        for r in data["labels"]
        if r["doc_id"] in held_out_predictions and r["quality"] is not None
    ]
    assert (
        np.mean(
            [
                held_out_predictions[row["doc_id"]] == row["quality"]
                for row in labelled_rows
            ]
        )
        >= 0.9
    )


def test_url_filter(spark, data):
    rows = collect_dicts(queries.url_filter(spark, data.path))
    assert sorted(group_by(rows, "page_id")) == sorted(
        page["page_id"] for page in data["pages"]
    )
    for row in rows:
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{row['host']}".endswith(f".{rule.host}")
            and row["path"].startswith(rule.path)
        ]
        model_fallback = (0, None, "block" if row["block_score"] > 0.5 else "allow")
        assert (row["rule"], row["verdict"]) == max(
            matching_rules, default=model_fallback
        )[1:]


def test_sequence_packing(spark, data, texts):
    token_ids = brute_force.tokenize_texts(texts, 1)
    chunks = collect_dicts(queries.sequence_packing(spark, data.path))
    for chunk in chunks:
        doc_token_ids = token_ids[chunk["doc_id"]]
        assert chunk["ids_crc32"] == checksum(
            doc_token_ids[chunk["start"] :][: chunk["length"]]
        )
        assert (
            chunk["doc_tokens"] == len(doc_token_ids)
            and chunk["offset"] + chunk["length"] <= 2048
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk["length"] for chunk in chunks) == total_tokens
    assert len(group_by(chunks, "sequence_id")) <= 1.01 * total_tokens / 2048 + 1


def test_hilbert_sharding(spark, data, texts):
    result_df = queries.hilbert_sharding(spark, data.path)
    assert get_schema_ddl(result_df) == (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    rows_per_shard = np.bincount(
        [shard for (shard,) in collect_sorted_tuples(result_df, "shard")]
    )
    assert len(rows_per_shard) == 24 and np.ptp(rows_per_shard) <= 1
    assert collect_sorted_tuples(result_df, "shard", "slot") == [
        (s, n) for s in range(24) for n in range(rows_per_shard[s])
    ]
