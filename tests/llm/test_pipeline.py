"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderdock.llm.corpus import TABLES
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    replace_random_words,
)
from tests.support import (
    create_arrow_table,
    collect_dicts,
    group_by,
    collect_sorted_tuples,
)

RANDOM = Random(10)
CLEAN_DOCS = {n: generate_prose(RANDOM, RANDOM.randint(150, 300)) for n in range(60)}
LOW_QUALITY_DOCS = {
    n: generate_low_quality_text(RANDOM, RANDOM.randint(150, 300))
    for n in range(60, 100)
}
PASSAGE = generate_prose(RANDOM, 60)
ITEM = generate_prose(RANDOM, 30)
OPENING = generate_prose(RANDOM, 150)
INJECTED_DOCS = {
    100: CLEAN_DOCS[0],
    101: replace_random_words(RANDOM, CLEAN_DOCS[1], 2),
    102: f"{generate_prose(RANDOM, 150)} {PASSAGE}",
    103: f"{OPENING} {PASSAGE}",
    104: f"{generate_prose(RANDOM, 150)} {ITEM}",
    105: " ".join(CLEAN_DOCS[2].split(" ")[:100]),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = {
        "documents": [
            (n, t, "en", None, len(t))
            for n, t in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
        ],
        "labels": [(n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        "benchmark": [(1, ITEM)],
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(TABLES[name], rows), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def test_stages_remove_expected_content_and_are_skipped_on_rerun(
    spark, data_dir, tmp_path, monkeypatch
):
    segments = collect_dicts(
        corpus_pipeline.run(spark, data_dir, str(tmp_path)).orderBy("start")
    )

    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    expected_changes = [
        (LOW_QUALITY_DOCS, {}),
        ([100, 101], {}),
        ([105], {103: f"{OPENING} "}),
        ([104], {}),
    ]
    for (name, _), (dropped, trimmed) in zip(corpus_pipeline.STAGES, expected_changes):
        texts = {n: text for n, text in (texts | trimmed).items() if n not in dropped}
        stage_output = spark.read.parquet(str(tmp_path / name))
        assert collect_sorted_tuples(stage_output) == [
            (n, text, "en", None, len(text)) for n, text in texts.items()
        ]
    assert brute_force.tokenize_texts(texts, 1) == {
        doc_id: np.frombuffer(
            b"".join(segment["ids"] for segment in doc_segments), "<u4"
        ).tolist()
        for doc_id, doc_segments in group_by(segments, "doc_id").items()
    }

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, str(tmp_path)).count() == len(segments)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, stage):
    texts = dict(enumerate([CLEAN_DOCS[0], *EDGE_CASE_TEXTS]))
    result = stage(spark, documents(spark, texts), data_dir)
    ids = [doc_id for (doc_id,) in collect_sorted_tuples(result, "doc_id")]
    assert 0 in ids and set(ids) <= set(texts)
    if name != "sequence_packing":
        assert result.columns == corpus_pipeline.COLUMNS and len(ids) == len(set(ids))
    if name != "quality_classifier":
        case_insensitive_duplicates = {5} if name == "minhash_near_dedup" else set()
        assert set(ids) == set(texts) - case_insensitive_duplicates
    assert stage(spark, documents(spark, {}), data_dir).collect() == []
