"""Language-agnostic, document-level text statistics for quality filtering."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from orderdock.llm.arrays import ngram_hashes, run_start_mask, deduplicate_sorted
from orderdock.llm.tasks import Columns, batch_column
from orderdock.llm.units import WordUnits

_PUNCTUATION = ".,;:?'\"()-"

# Each class is reported as a fraction of the text's total bytes.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "lower_share": string.ascii_lowercase.encode(),
    "non_ascii_share": bytes(range(0x80, 0x100)),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PUNCTUATION.encode(),
    "symbol_share": "".join(set(string.punctuation) - set(_PUNCTUATION)).encode(),
    "line_break_share": b"\n",
}

_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(c)) for c in _BYTE_CLASSES.values()], float
)

STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)

_SHORT_WORD_BYTES = (2, 3)


def text_statistics(spark: SparkSession, text: Column | str) -> Column:
    """Return a struct of ``STATISTICS`` as doubles, all 0 if the text is null or has no words."""
    return batch_column(
        spark, _measure, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def _measure(texts: pa.Array) -> Columns:
    words = WordUnits(texts)
    word_lengths = words.ends - words.starts
    trigrams = ngram_hashes(words.symbols, 3)
    is_short = np.isin(word_lengths, _SHORT_WORD_BYTES)
    stats = np.zeros((len(STATISTICS), len(texts)))
    for doc_idx, (start, end) in enumerate(pairwise(words.bounds.tolist())):
        if not (word_count := end - start):
            continue
        data = words.data[words.byte_bounds[doc_idx] : words.byte_bounds[doc_idx + 1]]
        word_hashes = words.symbols[start:end]
        doc_trigrams = trigrams[start : max(end - 2, start)]
        run_starts = np.flatnonzero(run_start_mask(np.sort(word_hashes)))
        lines = list(filter(None, data.tobytes().splitlines()))
        stats[:, doc_idx] = (
            *_BYTE_CLASS_MASKS @ np.bincount(data, minlength=256) / len(data),
            word_count,
            word_lengths[start:end].sum() / word_count,
            np.count_nonzero(is_short[start:end]) / word_count,
            len(run_starts) / word_count,
            np.diff(run_starts, append=word_count).max() / word_count,
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / word_count,
            (len(doc_trigrams) - len(deduplicate_sorted(doc_trigrams))) / word_count,
            1 - len(set(lines)) / len(lines),
        )
    return stats
