"""Find duplicate windows in a corpus by partitioning it into blocks small enough to index.

A window's *minimizer* is its n-gram with the smallest hash, so identical windows share a minimizer.
Consecutive windows with the same minimizer form a *piece*, and pieces are grouped by minimizer into
*buckets*. All occurrences of a window therefore fall in one bucket, and a *block* of complete
buckets can be searched independently.

Pieces are shuffled as a few numeric columns, without their text. Pieces in singleton buckets, the
majority in any corpus, are dropped. Identical pieces are counted before the shuffle and only the
first one's text is fetched, so duplicates add little cost. Two pieces are considered identical if
both their bucket hashes and their digests match (64 bits each).

A skewed bucket with too many distinct pieces, such as boilerplate that appears in many contexts, is
split into bands by the minimizer's offset within the window. The narrower the band, the longer the
n-gram shared by all its windows, which becomes the new bucket key. At width 1 that n-gram is the
whole window, so no bucket remains oversized.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderdock.llm.arrays import (
    ngram_hashes,
    overlap_group_start_mask,
    find_segment_indices,
    run_start_mask,
)
from orderdock.llm.shared_keys import find_rows_with_duplicate_key
from orderdock.llm.tasks import Batches, Columns, map_batches, run_steps, rebatch_by_key
from orderdock.llm.units import ByteUnits, WordUnits
from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join, repartition_small_input
from orderdock.sources.scratch import materialize

SPANS_TYPE = "array<struct<start: int, end: int>>"

# Buckets with more distinct pieces than this are split.
PIECES_PER_BUCKET = 1000

_PIECES_SCHEMA = "doc_id bigint, origin int, start int, windows int, repeats int, bucket bigint, digest bigint"
_EXCERPTS_SCHEMA = (
    "bucket bigint, crowded boolean, doc_id bigint, origin int, data binary"
)

# Number of windows hashed per chunk, sized to keep the arrays in the CPU cache.
_STRETCH = 2**16


@dataclass(frozen=True)
class RepeatSearch:
    """A search for repeated windows of ``window`` units.

    ``search_block`` receives a block's pieces, in corpus order within each bucket, and the window
    length. It returns the start and end offsets of the duplicates in the block. ``keep_first``
    indicates whether it retains the first occurrence of each.
    """

    units: type[ByteUnits] | type[WordUnits]
    window: int
    search_block: Callable[[ByteUnits | WordUnits, int], tuple[np.ndarray, np.ndarray]]
    keep_first: bool
    bucket_pieces: int = PIECES_PER_BUCKET

    def __post_init__(self):
        if self.window < 1 or self.bucket_pieces < 1:
            raise ValueError("the window length and the bucket size must be positive")

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``spans`` for documents with repeated text. Spans may overlap."""
        source_df = docs.selectExpr("doc_id", "0 AS origin", "binary(text) AS data")
        return run_steps(docs.sparkSession, partial(self._spans, source_df))

    @property
    def _reach(self) -> int:
        """The number of positions in a window at which its minimizer can start."""
        return max(1, self.window * 2 // 3)

    def _spans(self, source_df: DataFrame) -> DataFrame:
        span_dfs, block_dfs, width = [], [], self._reach
        while not span_dfs or not source_df.isEmpty():
            pieces_df = materialize(self._pieces_with_company(source_df, width))
            distinct_pieces_df = materialize(
                aggregate(
                    pieces_df,
                    ["bucket", "digest"],
                    copies="sum(repeats)",
                    first="min(struct(doc_id, start, origin, windows))",
                )
            )
            span_dfs.append(self._spans_of_copies(pieces_df, distinct_pieces_df))
            excerpts_df = materialize(
                self._excerpts(source_df, distinct_pieces_df, width)
            )
            block_dfs.append(excerpts_df.where("NOT crowded"))
            source_df = excerpts_df.where("crowded").select("doc_id", "origin", "data")
            width = isqrt(width) if width > 16 else 1

        sorted_df = (
            reduce(DataFrame.union, block_dfs)
            .repartition("bucket")
            .sortWithinPartitions("bucket", "doc_id", "origin")
        )
        span_dfs.append(
            map_batches(sorted_df, self._search, "doc_id bigint, start int, end int")
        )
        return aggregate(
            reduce(DataFrame.union, span_dfs),
            ["doc_id"],
            spans="collect_list(struct(start, end))",
        )

    def _pieces_with_company(self, source_df: DataFrame, width: int) -> DataFrame:
        split_fn = partial(self._cut, width=width)
        return find_rows_with_duplicate_key(
            repartition_small_input(source_df),
            split_fn,
            _PIECES_SCHEMA,
            "bucket",
            copies="repeats",
        )

    def _spans_of_copies(
        self, pieces_df: DataFrame, distinct_pieces_df: DataFrame
    ) -> DataFrame:
        is_first = (
            "doc_id = first.doc_id AND start = first.start"
            if self.keep_first
            else "false"
        )
        return (
            skew_safe_join(
                pieces_df, distinct_pieces_df.where("copies > 1"), ["bucket", "digest"]
            )
            .where(f"repeats > 1 OR NOT ({is_first})")
            .selectExpr(
                "doc_id",
                f"start + IF({is_first}, windows, 0) AS start",
                f"start + windows * repeats + {self.window - 1} AS end",
            )
        )

    def _excerpts(
        self, source_df: DataFrame, distinct_pieces_df: DataFrame, width: int
    ) -> DataFrame:
        """Fetch the text of each distinct piece's first occurrence, for unresolved buckets only."""
        unresolved_df = (
            aggregate(
                distinct_pieces_df,
                ["bucket"],
                n="count(*)",
                fewest_copies="min(copies)",
            )
            .where(f"n > 1 AND ({self.keep_first} OR fewest_copies = 1)")
            .selectExpr(
                "bucket", f"n > {self.bucket_pieces} AND {width} > 1 AS crowded"
            )
        )
        requests_df = aggregate(
            skew_safe_join(distinct_pieces_df, unresolved_df, ["bucket"]).select(
                "bucket", "crowded", "first.*"
            ),
            ["doc_id", "origin"],
            wanted="collect_list(struct(bucket, crowded, start, windows))",
        )
        return map_batches(
            source_df.join(requests_df, ["doc_id", "origin"]),
            self._fetch,
            _EXCERPTS_SCHEMA,
        )

    def _cut(self, batches: Batches, width: int) -> Iterator[Columns]:
        for batch in batches:
            units = self.units(batch["data"])
            doc_ids = batch["doc_id"].to_numpy()
            origins = batch["origin"].to_numpy()
            for chunk_start in range(0, len(units.symbols) - self.window + 1, _STRETCH):
                symbols = units.symbols[
                    chunk_start : chunk_start + _STRETCH + self.window - 1
                ]
                text_idx, starts, *rest = self._pieces(
                    symbols, units.bounds - chunk_start, width
                )
                yield doc_ids[text_idx], origins[text_idx], origins[
                    text_idx
                ] + starts, *rest

    def _pieces(self, symbols: np.ndarray, bounds: np.ndarray, width: int) -> Columns:
        """Return each piece's text index, offset, window count, repeat count, bucket and digest."""
        hashes = ngram_hashes(symbols, self.window - self._reach + 1)
        minimizer_idx = _sliding_argmin(hashes, self._reach)
        bands = np.zeros(len(minimizer_idx), np.int8)
        if width < self._reach:
            hashes = ngram_hashes(symbols, self.window - width + 1)
            bands = (minimizer_idx - np.arange(len(minimizer_idx))) // width

        is_start = run_start_mask(minimizer_idx, bands)
        edges = np.concatenate([bounds, bounds - self.window + 1])
        is_start[edges[(edges >= 0) & (edges < len(is_start))]] = True
        starts = np.flatnonzero(is_start)
        n_windows = np.diff(starts, append=len(is_start))
        text_idx = find_segment_indices(starts, bounds)
        in_bounds = starts + self.window <= bounds[text_idx + 1]
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]
        text_idx = text_idx[in_bounds]

        digests = self.units.digests(
            symbols, starts, starts + n_windows + self.window - 1
        )

        # Periodic text produces runs of identical pieces; run-length encode each as a single row.
        run_starts = np.flatnonzero(run_start_mask(text_idx, digests))
        repeats = np.diff(run_starts, append=len(starts))
        starts = starts[run_starts]
        text_idx = text_idx[run_starts]
        bands = bands[starts].astype(np.int64)
        buckets = hashes[minimizer_idx[starts] - bands * width].view(np.int64) ^ bands
        digests = digests[run_starts].view(np.int64)
        return (
            text_idx,
            starts - bounds[text_idx],
            n_windows[run_starts],
            repeats,
            buckets,
            digests,
        )

    def _fetch(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            units = self.units(batch["data"])
            text_idx, (buckets, is_oversized, starts, n_windows) = _unnest(
                batch["wanted"]
            )
            batch_offsets = (
                units.bounds[text_idx] + starts - batch["origin"].to_numpy()[text_idx]
            )
            excerpts = units.excerpts(
                batch_offsets, batch_offsets + n_windows + self.window - 1
            )
            yield buckets, is_oversized, batch["doc_id"].to_numpy()[
                text_idx
            ], starts, excerpts

    def _search(self, batches: Batches) -> Iterator[Columns]:
        for block in rebatch_by_key(batches, "bucket"):
            units = self.units(block["data"])
            spans = Spans.merging(*self.search_block(units, self.window), units.bounds)
            shift = (block["origin"].to_numpy() - units.bounds[:-1])[spans.texts]
            yield block["doc_id"].to_numpy()[
                spans.texts
            ], spans.starts + shift, spans.ends + shift


@dataclass(frozen=True)
class Spans:
    """Sorted, merged ranges of units in a batch, each with the index of the text containing it."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def merging(cls, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> Spans:
        """Merge overlapping or adjacent ranges within each text."""
        order = np.argsort(starts)
        starts, ends = starts[order], ends[order]
        text_idx = find_segment_indices(starts, bounds)
        group_starts = np.flatnonzero(overlap_group_start_mask(text_idx, starts, ends))
        return cls(
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
            text_idx[group_starts],
            bounds,
        )

    @classmethod
    def from_column(cls, spans: pa.Array, bounds: np.ndarray) -> Spans:
        text_idx, (starts, ends) = _unnest(spans)
        return cls.merging(bounds[text_idx] + starts, bounds[text_idx] + ends, bounds)

    def to_column(self) -> pa.Array:
        text_starts = self.bounds[self.texts]
        spans = pa.StructArray.from_arrays(
            [self.starts - text_starts, self.ends - text_starts], names=["start", "end"]
        )
        return pa.ListArray.from_arrays(
            self._first_of_each_text().astype(np.int32), spans
        )

    def covered(self) -> np.ndarray:
        """Count the units covered by each text's spans."""
        cumulative_lengths = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        return np.diff(cumulative_lengths[self._first_of_each_text()])

    def outside(self) -> np.ndarray:
        """Return a boolean mask of the units not covered by any span."""
        edges = np.column_stack([self.starts, self.ends]).ravel()
        lengths = np.diff(edges, prepend=0, append=self.bounds[-1])
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

    def _first_of_each_text(self) -> np.ndarray:
        return np.searchsorted(self.texts, np.arange(len(self.bounds)))


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the smallest hash in each sliding window, comparing the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & index_mask).view(np.int64)


def _unnest(list_array: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Explode a list-of-structs column into parent row indices and one array per struct field."""
    row_idx = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )
    return row_idx, [
        field.to_numpy(zero_copy_only=False) for field in list_array.flatten().flatten()
    ]
