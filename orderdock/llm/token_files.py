"""Store a tokenized corpus as Parquet list columns, laid out for selective reads.

``tokens/`` has one row per document, in ascending ``doc_id`` order within and across files. Token
ids are a dictionary- or delta-encoded list column. The metadata columns are delta-encoded and can
be read without scanning the ids. Row groups and pages are kept small, so page indexes narrow a
lookup by document or token offset to a few pages.

``manifest/`` has one row per file, with the file's global token offset. It is written last.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderdock.llm.corpus import select_document_texts
from orderdock.llm.tasks import (
    Batches,
    Columns,
    get_worker_cached,
    map_batches,
    get_shuffle_partitions,
)
from orderdock.llm.tokenizer import Encoder, read_tokenizer
from orderdock.operators.aggregate import aggregate
from orderdock.operators.sequence import Sequences, running_sum
from orderdock.operators.skew import skew_safe_join
from orderdock.sources.scratch import materialize, scratch_scope

# `part` is the partition's first doc_id; `offset` is a document's token offset in that partition.
_TOKENS_SCHEMA = (
    "part bigint, doc_id bigint, offset bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = "part bigint, file string, last_doc_id bigint, part_tokens bigint, part_start bigint"


@dataclass(frozen=True)
class EncodingOptions:
    """Parquet encoding options. Use dictionary encoding for text and delta for sequential ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            "maxRecordsPerFile": "0",
            # The v2 writer is needed to delta-encode integer columns that have no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus stored at ``path``. The ``start`` column is a global token offset."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs_df: DataFrame,
        path: str,
        end_id: int,
        tokenizer_path: str | None = None,
        layout: EncodingOptions = EncodingOptions(),
    ) -> TokenFiles:
        """Tokenize each text in full, append ``end_id`` and write to ``path``, which must be new.

        A null or empty text is stored as ``end_id`` alone. Invalid UTF-8 is replaced with U+FFFD.
        """
        token_files = cls(docs_df.sparkSession, path)
        sorted_df = (
            select_document_texts(docs_df)
            .repartitionByRange(get_shuffle_partitions(token_files.spark), "doc_id")
            .sortWithinPartitions("doc_id")
            .selectExpr("doc_id", "make_valid_utf8(text) AS text")
        )
        tokens_df = map_batches(
            sorted_df,
            _tokenize,
            _TOKENS_SCHEMA,
            definition=read_tokenizer(tokenizer_path),
            end_id=end_id,
        )
        tokens_df.write.options(**layout.writer_options()).parquet(f"{path}/tokens")
        token_files._write_manifest()
        return token_files

    def manifest(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``doc_id`` filters skip pages."""
        part_offsets_df = self.manifest().select("part", "part_start")
        return skew_safe_join(self._rows(), part_offsets_df, ["part"]).selectExpr(
            "doc_id", "part_start + offset AS start", "n_tokens", "ids"
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return tokens in ``[start, stop)`` as ``doc_id``, ``start`` and ``ids`` per document.

        Only files that overlap the range are opened, and pages past its end are skipped.
        """
        overlap_filter = f"{start} < {stop} AND part_start < {stop} AND part_start + part_tokens > {start}"
        parts_df = self.manifest().where(overlap_filter)
        parts = parts_df.orderBy("part").collect()
        tokens_df = self._rows(*(part.file for part in parts))
        if parts:
            tokens_df = tokens_df.where(
                f"part < {parts[-1].part} OR offset < {stop - parts[-1].part_start}"
            )
        start_expr = f"greatest(own_start, {start})"
        return (
            skew_safe_join(tokens_df, parts_df, ["part"])
            .selectExpr("*", "part_start + offset AS own_start")
            .where(f"own_start + n_tokens > {start}")
            .selectExpr(
                "doc_id",
                f"{start_expr} AS start",
                f"slice(ids, int({start_expr} - own_start) + 1, int(least({stop} - {start_expr}, n_tokens)))"
                " AS ids",
            )
        )

    def _rows(self, *file_names: str) -> DataFrame:
        paths = (f"{self.path}/tokens/{name}" for name in file_names or [""])
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(*paths)

    def _write_manifest(self) -> None:
        parts_df = aggregate(
            self._rows(),
            ["part", "_metadata.file_name AS file"],
            last_doc_id="max(doc_id)",
            part_tokens="sum(n_tokens)",
        )
        with scratch_scope():
            ordered_parts = Sequences.of(materialize(parts_df), [], ["part"])
            cumulative_df = ordered_parts.measure(
                so_far=running_sum("part_tokens")
            ).rows
            manifest_df = cumulative_df.selectExpr(
                *parts_df.columns, "so_far - part_tokens AS part_start"
            )
            manifest_df.write.parquet(f"{self.path}/manifest")


def _tokenize(batches: Batches, definition: str, end_id: int) -> Iterator[Columns]:
    encoder = get_worker_cached(Encoder, definition, end_id)
    part_id = None
    part_offset = 0
    for batch in batches:
        part_id = batch["doc_id"][0].as_py() if part_id is None else part_id
        ids, offsets = encoder.encode(batch["text"])
        id_lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
        yield [part_id] * len(batch), batch["doc_id"], part_offset + offsets[
            :-1
        ], np.diff(offsets), id_lists
        part_offset += offsets[-1]
