"""Find documents that contain an exact or approximate match of a benchmark passage.

The benchmark is the query set. It is broadcast in blocks with a bounded character count, and each
block is searched for map-side across all documents. Only the matches are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from orderdock.llm.arrays import overlap_group_start_mask
from orderdock.llm.corpus import select_document_texts, deduplicate_documents
from orderdock.llm.qgram_filter import MatchRule, NormalisedTexts, PassageIndex
from orderdock.llm.tasks import Batches, Columns, map_batches, run_steps
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import repartition_small_input
from orderdock.sources.scratch import materialize

# Indexing a block of this size uses about 100 MB per task.
BLOCK_CHARS = 1_000_000

_MATCHES_SCHEMA = "doc_id bigint, item_id bigint, start int, end int, edits int"


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per benchmark item and document span that match under ``rule``.

    ``benchmark`` has ``item_id`` and ``text``. Case, punctuation and whitespace are ignored. The
    result has ``doc_id``, ``item_id``, ``start`` and ``end`` (code point offsets), and ``edits``
    (the minimum edit distance of any passage in the span). Null and empty texts on either side
    never match, duplicate items count once, and items without an id get a null ``item_id``.
    """
    texts = repartition_small_input(select_document_texts(docs)).selectExpr(
        "doc_id", "make_valid_utf8(text) AS text"
    )
    return run_steps(
        docs.sparkSession,
        partial(_find_all_matches, texts, benchmark, rule, block_chars),
    )


def build_contamination_report(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per document with a ``contaminated`` flag and match statistics."""
    match_stats = aggregate(
        matches,
        ["doc_id"],
        n_items="count(DISTINCT struct(item_id))",
        n_matches="count(*)",
        longest_match="max(end - start)",
        fewest_edits="min(edits)",
    )
    doc_ids = docs.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
    return doc_ids.join(match_stats, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("n_items", "n_matches", "longest_match")
        ),
        "fewest_edits",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the documents with no benchmark match, preserving all columns."""
    contaminated_ids = find_benchmark_matches(docs, benchmark, rule).select("doc_id")
    return deduplicate_documents(docs).join(contaminated_ids, "doc_id", "left_anti")


def _find_all_matches(
    texts: DataFrame, benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> DataFrame:
    spark = texts.sparkSession
    match_dfs = [spark.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for items in _iter_benchmark_blocks(benchmark, block_chars):
        block = spark.sparkContext.broadcast(items)
        match_dfs.append(
            materialize(
                map_batches(texts, _search, _MATCHES_SCHEMA, block=block, rule=rule)
            )
        )
        block.unpersist()
    return reduce(DataFrame.union, match_dfs)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield blocks of at most ``block_chars`` characters. An oversized item gets its own block."""
    items = benchmark.where("text != ''").selectExpr(
        "bigint(item_id)", "make_valid_utf8(text)"
    )
    block, char_count = [], 0
    for item_id, text in items.distinct().toLocalIterator():
        if block and char_count + len(text) > block_chars:
            yield block
            block, char_count = [], 0
        block.append((item_id, text))
        char_count += len(text)
    if block:
        yield block


def _search(batches: Batches, block: Broadcast, rule: MatchRule) -> Iterator[Columns]:
    item_ids, item_texts = zip(*block.value)
    index = PassageIndex(item_texts, rule)
    for batch in batches:
        texts = NormalisedTexts(batch["text"].to_pylist())
        matches = index.matches(texts)
        if matches.size:
            text_idx, item_idx, start, end, edits = _merge_overlapping(matches)
            first, last = texts.raw_offsets(text_idx, np.stack([start, end - 1]))
            yield batch["doc_id"].take(text_idx), [
                item_ids[i] for i in item_idx
            ], first, last + 1, edits


def _merge_overlapping(matches: np.ndarray) -> list[np.ndarray]:
    text_idx, item_idx, start, end, edits = matches[:, np.lexsort(matches[[2, 1]])]
    group_starts = np.flatnonzero(overlap_group_start_mask(item_idx, start, end))
    end = np.maximum.reduceat(end, group_starts)
    edits = np.minimum.reduceat(edits, group_starts)
    return [
        text_idx[group_starts],
        item_idx[group_starts],
        start[group_starts],
        end,
        edits,
    ]
