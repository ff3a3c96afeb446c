"""Deduplicate long passages using relative Lempel-Ziv parsing, keeping the first occurrence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.llm.arrays import to_binary_array, lengths_to_offsets
from orderdock.llm.corpus import deduplicate_documents
from orderdock.llm.lempel_ziv import duplicate_spans
from orderdock.llm.repeats import PIECES_PER_BUCKET, SPANS_TYPE, RepeatSearch, Spans
from orderdock.llm.tasks import Columns, batch_column
from orderdock.llm.units import WordUnits


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, bucket_pieces: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also occurs earlier in the corpus.

    An earlier occurrence starts in a document with a smaller ID, or at a smaller offset in the same
    document. Words must match exactly; whitespace between them is ignored. Each part of a document
    is parsed against the only reference block that can contain its earlier occurrences, so no
    duplicates are missed.

    Returns the input columns with deduplicated ``text``, plus ``n_words``, ``n_removed`` and the
    removed ``spans`` as merged, half-open word ranges. Each span is removed with its trailing
    whitespace, and all other text is unchanged. Null text stays null and has zero words.
    ``bucket_pieces`` limits the work per task and does not affect the result.
    """
    docs = deduplicate_documents(docs.drop("n_words", "n_removed", "spans"))
    search = RepeatSearch(WordUnits, min_words, duplicate_spans, True, bucket_pieces)
    schema = f"kept binary, n_words bigint, n_removed bigint, spans {SPANS_TYPE}"
    result_col = batch_column(docs.sparkSession, _cut_words, schema, "text", "spans")
    result_df = docs.join(search.spans(docs), "doc_id", "left").withColumn(
        "spans", result_col
    )
    return result_df.withColumns(
        {
            "text": F.expr("IF(spans.n_removed > 0, string(spans.kept), text)"),
            **{
                name: F.col("spans")[name] for name in ("n_words", "n_removed", "spans")
            },
        }
    )


def _cut_words(texts: pa.Array, found: pa.Array) -> Columns:
    words = WordUnits(texts)
    spans = Spans.from_column(found, words.bounds)
    next_word_starts = np.append(words.starts, len(words.data))[spans.ends]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[spans.texts + 1])
    byte_spans = Spans(
        words.starts[spans.starts], byte_ends, spans.texts, words.byte_bounds
    )
    deduped_sizes = np.diff(words.byte_bounds) - byte_spans.covered()
    deduped_texts = to_binary_array(
        words.data[byte_spans.outside()], lengths_to_offsets(deduped_sizes)
    )
    return deduped_texts, np.diff(words.bounds), spans.covered(), spans.to_column()
