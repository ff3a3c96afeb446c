"""Cluster near-duplicate documents with a chosen-path similarity join over MinHash tokens.

1. Deduplicate identical shingle sets, keeping one representative document for each.
2. Route the sets through the first levels of every tree and drop singleton nodes.
3. Resolve dense clusters up front, since no tree would split them at any depth. A node's *pivot* is
   its most central set, and a set's cluster center (``home``) is the most central pivot similar to
   it. Comparing each set with its center connects a cluster of any size in linear time. Only sets
   that fail this check are compared with the rest of their cluster.
4. Skip nodes whose sets all belong to one cluster. Compare a node exhaustively if few of its sets
   (``outsiders``) fall outside its most common cluster. Split the remaining nodes further, and at
   the maximum depth compare them exhaustively too, in tiles.

Tokens only generate candidates: every edge is verified on the full shingle sets. For verification,
each cluster is hash-partitioned into *cells* of bounded size, so a text is shuffled once per cell
it probes rather than once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from orderdock.llm.arrays import deduplicate_sorted
from orderdock.llm.chosen_path import ChosenPathForest, signature, to_signature_matrix
from orderdock.llm.corpus import select_document_texts
from orderdock.llm.shared_keys import find_rows_with_duplicate_key
from orderdock.llm.shingles import ShingleSetIndex, shingle_sets
from orderdock.llm.tasks import (
    Batches,
    Columns,
    batch_column,
    map_batches,
    run_steps,
    rebatch_by_key,
)
from orderdock.operators.aggregate import aggregate
from orderdock.operators.graph import label_connected_components
from orderdock.operators.skew import skew_safe_join, repartition_small_input
from orderdock.sources.scratch import materialize, materialize_result

# Tree levels to descend before the first node size check, and between subsequent checks.
_INITIAL_LEVELS = 5
_LEVELS_PER_ROUND = 2

_CELL_SHINGLES = 100_000

_MEMBERS_SCHEMA = "node bigint, doc_id bigint"


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    recall: float = 0.999,
    leaf_size: int = 128,
    max_depth: int = 9,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id
    in its connected component) and ``kept`` (whether the two ids are equal). There are no false
    positive edges, and each true edge is found with probability at least ``recall``. Null, empty
    and blank texts have no shingles and never match, not even each other. ``leaf_size`` is the
    size threshold at which a node stops being split.
    """
    forest = ChosenPathForest(percent / 100, recall, max_depth)
    join = _SimilarityJoin(forest, shingle_words, percent, leaf_size)
    return run_steps(
        docs.sparkSession, partial(join.classes, select_document_texts(docs))
    )


@dataclass(frozen=True)
class _SimilarityJoin:
    forest: ChosenPathForest
    shingle_words: int
    percent: int
    leaf_size: int

    def classes(self, texts: DataFrame) -> DataFrame:
        schema = "doc_id bigint, n_shingles bigint, digest binary, tokens binary"
        sketches = materialize(
            map_batches(repartition_small_input(texts), self._sketch, schema)
        )
        sets = materialize(
            aggregate(
                sketches.where("n_shingles > 0"),
                ["digest", "n_shingles"],
                doc_id="min(doc_id)",
                tokens="any_value(tokens)",
            )
        )
        labels = self._labels(sets.drop("digest"), texts)
        labelled = materialize(
            sets.join(labels, "doc_id", "left").selectExpr(
                "doc_id", "digest", "coalesce(label, doc_id) AS label"
            )
        )
        min_ids = aggregate(labelled, ["label"], least_id="min(doc_id)")
        components = skew_safe_join(labelled, min_ids, ["label"]).select(
            "digest", "least_id"
        )
        return skew_safe_join(sketches, components, ["digest"], "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(least_id, doc_id) AS component_id",
            "doc_id = coalesce(least_id, doc_id) AS kept",
        )

    def _labels(self, sets: DataFrame, texts: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and connected component ``label`` of every candidate set."""
        spark = sets.sparkSession
        depth = min(_INITIAL_LEVELS, self.forest.max_depth)
        members = materialize_result(spark, partial(self._shared_nodes, sets, depth))
        assignments = materialize_result(spark, partial(self._places, sets, members))
        inter_cluster_probes = materialize_result(
            spark,
            lambda: self._compare(
                self._leaves(sets, members, assignments, depth), sets
            ),
        )
        return self._connect(
            materialize(_with_texts(assignments, inter_cluster_probes, texts)),
            inter_cluster_probes,
        )

    def _connect(
        self, candidates: DataFrame, inter_cluster_probes: DataFrame
    ) -> DataFrame:
        """Label sets that match their cluster center with its id, then merge connected labels."""
        non_centers = candidates.where("home != doc_id")
        center_probes = non_centers.selectExpr("cell", "home AS doc_id")
        self_labelled = candidates.selectExpr("*", "doc_id AS label")
        center_edges = self._links(
            self_labelled, center_probes, sample_from=center_probes
        ).toDF("label", "doc_id")

        labelled = candidates.join(center_edges, "doc_id", "left").selectExpr(
            *candidates.columns, "coalesce(label, doc_id) AS label"
        )
        all_cells_expr = (
            "explode(transform(sequence(0, cells - 1), n -> xxhash64(home, n))) AS cell"
        )
        intra_cluster_probes = non_centers.join(
            center_edges, "doc_id", "left_anti"
        ).selectExpr(all_cells_expr, "doc_id")
        edges = self._links(
            labelled,
            intra_cluster_probes.union(inter_cluster_probes),
            sample_from=inter_cluster_probes,
        )
        # A cluster center may itself be linked to a more central one.
        chained_edges = center_edges.join(
            center_edges.selectExpr("label AS doc_id").distinct(), "doc_id", "left_semi"
        )
        merged_labels = label_connected_components(edges.union(chained_edges)).toDF(
            "label", "merged"
        )
        return skew_safe_join(
            labelled, merged_labels, ["label"], "left", sample_from=center_edges
        ).selectExpr("doc_id", "coalesce(merged, label) AS label")

    def _leaves(
        self, sets: DataFrame, members: DataFrame, assignments: DataFrame, depth: int
    ) -> DataFrame:
        """Recursively split large nodes and return the leaf members to compare exhaustively."""
        members = materialize(_filter_active_nodes(members, assignments))
        is_leaf = f"outsiders <= {self.leaf_size} OR {depth >= self.forest.max_depth}"
        non_leaf_members = members.where(f"NOT ({is_leaf})").select("doc_id", "node")
        if non_leaf_members.isEmpty():
            return members
        levels = min(_LEVELS_PER_ROUND, self.forest.max_depth - depth)
        children = self._children(non_leaf_members.join(sets, "doc_id"), levels)
        return members.where(is_leaf).union(
            self._leaves(sets, children, assignments, depth + levels)
        )

    def _children(self, sets: DataFrame, levels: int) -> DataFrame:
        return materialize(
            map_batches(sets, self._branch, _MEMBERS_SCHEMA, levels=levels)
        )

    def _shared_nodes(self, sets: DataFrame, depth: int) -> DataFrame:
        branch = partial(self._branch, levels=depth)
        members = materialize(
            find_rows_with_duplicate_key(
                repartition_small_input(sets), branch, _MEMBERS_SCHEMA, "node"
            )
        )
        return skew_safe_join(
            members, aggregate(members, ["node"], size="count(*)"), ["node"]
        )

    def _places(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        """Assign each set a cluster center (``home``) and a ``cell`` within that cluster.

        ``cells`` is the cluster's cell count. A set's centrality is the total size of the nodes
        that contain it, with ties broken by the lowest id.
        """
        centrality = aggregate(members, ["doc_id"], met="sum(size)").join(
            sets, "doc_id"
        )
        rank_expr = "struct(-met AS remoteness, doc_id, n_shingles) AS own"
        ranked = members.join(centrality, "doc_id").selectExpr("node", rank_expr)
        node_pivots = aggregate(ranked, ["node"], best="min(own)")
        size_args = "(own.n_shingles, best.n_shingles)"
        pairs = materialize(
            skew_safe_join(ranked, node_pivots, ["node"], sample_from=members)
            .where(
                f"own != best AND 100 * least{size_args} >= {self.percent} * greatest{size_args}"
            )
            .selectExpr("own.doc_id", "best.remoteness", "best.doc_id AS pivot_id")
            .distinct()
        )
        pivots = sets.selectExpr("doc_id AS pivot_id", "tokens AS pivot_tokens")
        match_counts = batch_column(
            sets.sparkSession, _shared_tokens, "n int", "tokens", "pivot_tokens"
        )
        is_similar = f"shared >= {self.forest.least_agreement}"
        centers = aggregate(
            skew_safe_join(pairs, pivots, ["pivot_id"])
            .join(sets, "doc_id")
            .withColumn("shared", match_counts.n),
            ["doc_id"],
            home=f"min(IF({is_similar}, struct(remoteness, pivot_id), NULL)).pivot_id",
        )
        clustered = materialize(
            sets.join(centers, "doc_id", "left").selectExpr(
                "doc_id", "n_shingles", "coalesce(home, doc_id) AS home"
            )
        )
        cell_counts = aggregate(
            clustered, ["home"], cells=f"ceil(sum(n_shingles) / {_CELL_SHINGLES})"
        )
        return skew_safe_join(clustered, cell_counts, ["home"]).selectExpr(
            "doc_id",
            "home",
            "cells",
            "xxhash64(home, pmod(xxhash64(doc_id), cells)) AS cell",
        )

    def _compare(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Generate (cell, doc_id) probes by comparing signatures across clusters in each node.

        Large nodes are hashed into buckets: first those for the minority clusters, then those for
        the most common cluster. Each tile pairs two buckets, at least one of them a minority bucket.
        """
        is_large = f"size > {self.leaf_size}"
        minority_buckets = f"IF({is_large}, ceil(outsiders / {self.leaf_size}), 1)"
        majority_buckets = (
            f"IF({is_large}, ceil((size - outsiders) / {self.leaf_size}), 0)"
        )
        in_majority = f"{is_large} AND is_insider"
        hash_bucket = "pmod(xxhash64(doc_id), {})".format
        tiles = (
            members.join(sets, "doc_id")
            .selectExpr(
                "*",
                f"IF({in_majority}, {minority_buckets} + {hash_bucket(majority_buckets)}, {hash_bucket(minority_buckets)}) AS own",
                f"explode(sequence(0, {minority_buckets} + IF({in_majority}, 0, {majority_buckets}) - 1)) AS other",
            )
            .selectExpr(
                "xxhash64(node, least(own, other), greatest(own, other)) AS tile",
                *("is_insider", "doc_id", "home", "cell", "n_shingles", "tokens"),
            )
        )
        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", "is_insider", "doc_id"
        )
        return map_batches(
            sorted_tiles, self._nominate, "cell bigint, doc_id bigint"
        ).distinct()

    def _links(
        self, candidates: DataFrame, probes: DataFrame, sample_from: DataFrame
    ) -> DataFrame:
        """Verify each probe against its cell using the full shingle sets.

        Returns edges (a, b), where ``a`` is the probe-side label and ``b`` the build-side label.
        """
        build_side = candidates.join(
            probes.select("cell").distinct(), "cell", "left_semi"
        )
        texts = candidates.drop("cell")
        probe_side = skew_safe_join(
            probes.distinct(), texts, ["doc_id"], sample_from=sample_from
        )
        cell_rows = build_side.selectExpr(
            "cell", "label", "text", "false AS is_probe"
        ).union(probe_side.selectExpr("cell", "label", "text", "true"))
        sorted_rows = cell_rows.repartition("cell").sortWithinPartitions(
            "cell", "is_probe"
        )
        edges = map_batches(sorted_rows, self._confirm, "a bigint, b bigint")
        return materialize(edges.where("a != b"))

    def _sketch(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], self.shingle_words))
            yield batch["doc_id"], *(
                list(map(f, sets)) for f in (len, xxh3_128_digest, signature)
            )

    def _branch(self, batches: Batches, levels: int) -> Iterator[Columns]:
        """Route sets down ``levels`` levels from their ``node``, or from all roots if absent."""
        for batch in batches:
            tokens = to_signature_matrix(batch["tokens"])
            if "node" in batch.schema.names:
                rows = np.arange(len(batch))
                nodes = batch["node"].to_numpy().view(np.uint64)
            else:
                rows, nodes = self.forest.roots(len(batch))
            for _ in range(levels):
                rows, nodes = self.forest.children(rows, nodes, tokens)
            order = np.argsort(rows, kind="stable")
            yield nodes[order].view(np.int64), batch["doc_id"].take(rows[order])

    def _nominate(self, batches: Batches) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile"):
            tiles, centers, sizes = (
                batch[c].to_numpy() for c in ("tile", "home", "n_shingles")
            )
            cells, cell_codes = np.unique(batch["cell"].to_numpy(), return_inverse=True)
            tokens = to_signature_matrix(batch["tokens"])
            rows = np.arange(len(batch))
            probe_keys = []
            tile_ends = np.searchsorted(tiles, tiles, "right")
            for offset in count(1):
                rows = rows[rows + offset < tile_ends[rows]]
                pair_sizes = sizes[rows], sizes[rows + offset]
                passes_size_filter = 100 * np.minimum(
                    *pair_sizes
                ) >= self.percent * np.maximum(*pair_sizes)
                left = rows[
                    passes_size_filter & (centers[rows] != centers[rows + offset])
                ]
                match_counts = np.count_nonzero(
                    tokens[left] == tokens[left + offset], axis=1
                )
                left = left[match_counts >= self.forest.least_agreement]
                probe_keys.append(cell_codes[left + offset] * len(batch) + left)
                if not len(rows):
                    break
            cell_idx, probe_rows = np.divmod(
                deduplicate_sorted(np.concatenate(probe_keys)), len(batch)
            )
            yield cells[cell_idx], batch["doc_id"].take(probe_rows)

    def _confirm(self, batches: Batches) -> Iterator[Columns]:
        """Yield verified edges by streaming each cell's probes against its build-side rows.

        Build-side rows must arrive first, and are the only rows held in memory across batches.
        """
        current_cell = None
        for batch in batches:
            rows = zip(
                *(batch[name].to_pylist() for name in ("cell", "label", "is_probe"))
            )
            edges = []
            for (cell, label, is_probe), shingles in zip(
                rows, shingle_sets(batch["text"], self.shingle_words)
            ):
                if cell != current_cell:
                    current_cell, build_rows, index = cell, [], None
                if not is_probe:
                    build_rows.append((label, shingles))
                elif build_rows:
                    index = index or ShingleSetIndex(*zip(*build_rows))
                    edges += [
                        (label, other) for other in index.link(shingles, self.percent)
                    ]
            yield np.array(edges, np.int64).reshape(-1, 2).T


def _filter_active_nodes(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the members of nodes that span more than one cluster."""
    assigned_members = members.select("node", "doc_id").join(assignments, "doc_id")
    node_stats = aggregate(
        aggregate(assigned_members, ["node", "home"], n="count(*)"),
        ["node"],
        size="sum(n)",
        outsiders="sum(n) - max(n)",
        commonest="max(struct(n, home)).home",
    )
    return skew_safe_join(
        assigned_members,
        node_stats.where("outsiders > 0"),
        ["node"],
        sample_from=members,
    ).selectExpr("* EXCEPT (commonest)", "home = commonest AS is_insider")


def _with_texts(
    assignments: DataFrame, probes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join texts to the sets that need verification. This shuffles the texts.

    Includes non-center sets, their centers, probing sets and the members of probed cells.
    """
    non_centers = assignments.where("home != doc_id")
    probed = assignments.join(probes.select("cell").distinct(), "cell", "left_semi")
    id_dfs = [
        *(df.select("doc_id") for df in (non_centers, probes, probed)),
        non_centers.select("home"),
    ]
    candidates = assignments.join(
        reduce(DataFrame.union, id_dfs).distinct(), "doc_id", "left_semi"
    )
    # Candidates grow with the corpus, so don't broadcast. A hash join avoids sorting the texts.
    return texts.join(candidates.hint("shuffle_hash"), "doc_id")


def _shared_tokens(left: pa.Array, right: pa.Array) -> Columns:
    return [
        np.count_nonzero(
            to_signature_matrix(left) == to_signature_matrix(right), axis=1
        )
    ]
