"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderdock.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_segment_indices,
    run_start_mask,
)
from orderdock.llm.corpus import select_document_texts
from orderdock.llm.tasks import (
    Batches,
    Columns,
    get_worker_cached,
    map_batches,
    get_shuffle_partitions,
    rebatch_by_key,
)
from orderdock.llm.tokenizer import Encoder, read_tokenizer
from orderdock.operators.aggregate import aggregate

_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, ids binary"
)

# Per-document overhead used when sizing pools, which limits the number of tiny documents per pool.
_DOCUMENT_BYTES = 256

# Piece: (start offset in the pool's tokens, length). Window: (load in tokens, assigned pieces).
Piece = tuple[int, int]
Window = tuple[int, list[Piece]]


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = 2048,
    min_gap: int = 32,
    tokenizer_path: str | None = None,
    pool_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize documents and pack every token into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``; null or empty text yields only
    ``end_id``. Documents longer than ``capacity`` are split into full sequences and a remainder.
    Remainders are first packed whole, then a few are split to fill gaps of at least ``min_gap``
    tokens. Set ``min_gap`` to ``capacity`` to disable these splits at a few percent of padding.

    Returns one row per piece with ``doc_id``, ``start`` (within the document), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (within the sequence, where pieces are contiguous)
    and ``ids`` (little-endian 32-bit integers).

    Documents are hash-partitioned by id into pools of about ``pool_bytes``, each packed
    independently. The result doesn't depend on input partitioning. Sequence ids aren't consecutive.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    texts = select_document_texts(docs)
    (total_bytes,) = texts.selectExpr(
        f"sum(octet_length(text) + {_DOCUMENT_BYTES}L)"
    ).first()
    pools = (total_bytes or 0) // pool_bytes + 1
    num_partitions = min(pools, get_shuffle_partitions(docs.sparkSession))
    sorted_texts = (
        texts.selectExpr("*", f"pmod(xxhash64(doc_id), {pools}) AS pool")
        .repartitionById(num_partitions, F.expr(f"int(pool % {num_partitions})"))
        .sortWithinPartitions("pool", "doc_id")
        .withColumn("text", F.make_valid_utf8("text"))
    )
    options = {
        "end_id": end_id,
        "capacity": capacity,
        "min_gap": min_gap,
        "pools": pools,
    }
    return map_batches(
        sorted_texts,
        _pack_pools,
        _PIECES_SCHEMA,
        definition=read_tokenizer(tokenizer_path),
        **options,
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return each sequence's padded ``ids``, with the ``doc_ids`` and ``lengths`` of its pieces."""
    pad_literal = f"X'{pad_id.to_bytes(4, 'little').hex()}'"
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    concat_ids_expr = "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    return aggregate(pieces, ["sequence_id"], pieces=sorted_pieces_expr).selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
        f"rpad({concat_ids_expr}, {4 * capacity}, {pad_literal}) AS ids",
    )


def pack_windows(pieces: Sequence[Piece], capacity: int) -> list[Window]:
    """Pack whole pieces, increasing the window count from its lower bound until none overflows."""
    num_windows = -(-sum(length for _, length in pieces) // capacity)
    while num_windows:
        windows = partition_by_differencing(pieces, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return windows
        num_windows += -(-overflow // capacity)
    return []


def partition_by_differencing(
    pieces: Sequence[Piece], num_windows: int
) -> list[Window]:
    """Partition the pieces into ``num_windows`` windows with approximately equal loads.

    Each piece starts as its own partition. The two partitions with the largest spread between
    maximum and minimum load are repeatedly merged, pairing the most loaded windows with the least
    loaded, until one remains. A partition is stored as a heap of its non-empty windows, so a merge
    combines only as many windows as necessary.
    """
    queue = [
        (-length, start, length, [(length, [(start, length)])])
        for start, length in pieces
    ]
    heapify(queue)
    while len(queue) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            queue
        ), heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        overlap = range(len(larger) + len(smaller) - num_windows)
        from_larger, from_smaller = (
            [heappop(heap) for _ in overlap] for heap in (larger, smaller)
        )
        merged = [
            (a + b, i + j)
            for (a, i), (b, j) in zip(from_larger, reversed(from_smaller))
        ]
        for window in smaller + merged:
            heappush(larger, window)
        max_load = max(max_load, other_max_load, *(load for load, _ in merged))
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heappush(queue, (min_load - max_load, tiebreaker, max_load, larger))
    return queue[0][3]


def fill_window_gaps(
    windows: Sequence[Window], capacity: int, min_gap: int
) -> list[list[Piece]]:
    """Eliminate the least loaded windows by splitting their pieces across the largest gaps."""
    windows, unassigned = sorted(windows, reverse=True), []
    free_capacity = sum(
        capacity - load for load, _ in windows if capacity - load >= min_gap
    )
    for _ in range(free_capacity // capacity):
        unassigned += windows.pop()[1]
    filled = []
    for load, pieces in reversed(windows):
        filled.append(sorted(pieces))
        while unassigned and load < capacity:
            start, length = unassigned.pop()
            fill_length = min(length, capacity - load)
            filled[-1].append((start, fill_length))
            load += fill_length
            if fill_length < length:
                unassigned.append((start + fill_length, length - fill_length))
    return filled


def _pack_pools(
    batches: Batches,
    definition: str,
    end_id: int,
    capacity: int,
    min_gap: int,
    pools: int,
) -> Iterator[Columns]:
    encoder = get_worker_cached(Encoder, definition, end_id)
    for batch in rebatch_by_key(batches, "pool"):
        pool_ids = batch["pool"].to_numpy()
        for pool_start, pool_end in pairwise(
            [*np.flatnonzero(run_start_mask(pool_ids)), len(batch)]
        ):
            pool = batch[pool_start:pool_end]
            token_ids, bounds = encoder.encode(pool["text"])
            starts, lengths, sequence_idx, offsets = np.array(
                _place_documents(bounds, capacity, min_gap)
            ).T
            doc_idx = find_segment_indices(starts, bounds)
            yield (
                pool["doc_id"].take(doc_idx),
                starts - bounds[doc_idx],
                lengths,
                np.diff(bounds)[doc_idx],
                sequence_idx * pools + pool_ids[pool_start],
                offsets,
                to_binary_array(
                    token_ids.astype("<u4").view(np.uint8),
                    4 * lengths_to_offsets(lengths),
                ),
            )


def _place_documents(
    bounds: np.ndarray, capacity: int, min_gap: int
) -> list[tuple[int, int, int, int]]:
    """Pack the documents delimited by ``bounds`` into sequences.

    Returns (start, length, sequence index, offset) for each piece, sorted by start.
    """
    pieces = [
        (start, min(capacity, doc_end - start))
        for doc_start, doc_end in pairwise(bounds.tolist())
        for start in range(doc_start, doc_end, capacity)
    ]
    windows = pack_windows([piece for piece in pieces if piece[1] < capacity], capacity)
    full_sequences = [[piece] for piece in pieces if piece[1] == capacity]
    placements = []
    for sequence_idx, sequence in enumerate(
        full_sequences + fill_window_gaps(windows, capacity, min_gap)
    ):
        offsets = accumulate((length for _, length in sequence), initial=0)
        placements += [
            (*piece, sequence_idx, offset) for piece, offset in zip(sequence, offsets)
        ]
    return sorted(placements)
