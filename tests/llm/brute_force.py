"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, groupby

from tokenizers import Tokenizer

from orderdock.llm.tokenizer import read_tokenizer


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def runs(mask):
    """Return the maximal runs of true values in the span format used by the operators."""
    spans, start = [], 0
    for flag, run in groupby(mask):
        end = start + len(list(run))
        if flag:
            spans.append({"start": start, "end": end})
        start = end
    return spans


def compute_repeat_masks(sequences, window_size, keep_first):
    """Return a mask per document id marking the items covered by a repeated window.

    With ``keep_first``, the first occurrence of a window does not count as a repeat.
    """
    windows = [
        (doc_id, start, sequence[start : start + window_size])
        for doc_id, sequence in sorted(sequences.items())
        for start in range(len(sequence) - window_size + 1)
    ]
    counts = Counter() if keep_first else Counter(window for _, _, window in windows)
    masks = {doc_id: [False] * len(sequence) for doc_id, sequence in sequences.items()}
    for doc_id, start, window in windows:
        counts[window] += keep_first
        if counts[window] > 1:
            masks[doc_id][start : start + window_size] = [True] * window_size
    return masks


def near_duplicate_classes(texts, shingle_words, threshold_percent):
    def get_shingles(text):
        tokens = words((text or "").encode().lower().decode())
        starts = range(max(len(tokens) - shingle_words + 1, bool(tokens)))
        return {tuple(tokens[start : start + shingle_words]) for start in starts}

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (d, len(shingles[d]), min(clusters[d]), d == min(clusters[d])) for d in texts
    )


def tokenize_texts(texts, eos_id, path=None):
    tokenizer = Tokenizer.from_str(read_tokenizer(path))
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for doc_id, text in sorted(texts.items())
    }


def normalise_text(text):
    return " ".join(
        "".join(c.lower()[0] if c.isalnum() else " " for c in text or "").split()
    )


def fewest_edits(text, item, rule):
    """Return the minimum edit distance from any passage of ``item`` to a substring of ``text``.

    Return None if the item is too short or the distance exceeds what the rule allows.
    """
    text = normalise_text(text)
    item = normalise_text(item)
    length = min(len(item), rule.passage_chars)
    if length < rule.min_chars:
        return None
    min_distance = length
    for start in {*range(0, len(item) - length, rule.stride), len(item) - length}:
        row = [0] * (len(text) + 1)
        for passage_char in item[start : start + length]:
            previous_row, row = row, [row[0] + 1]
            for index, text_char in enumerate(text):
                gap_cost = min(previous_row[index + 1], row[-1]) + 1
                row.append(
                    min(previous_row[index] + (text_char != passage_char), gap_cost)
                )
        min_distance = min(min_distance, *row)
    return min_distance if min_distance <= length * rule.error_rate + 1e-9 else None
