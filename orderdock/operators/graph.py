"""Connected components and neighbour counts for members linked by shared groups.

A group of n members implies O(n^2) edges, so these operators avoid building the full edge list.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from orderdock.operators.aggregate import aggregate
from orderdock.operators.skew import skew_safe_join
from orderdock.sources.scratch import materialize

# Groups up to this size are expanded into member pairs. Larger ones are counted without expansion.
MAX_SMALL_GROUP_SIZE = 16

KINDS_PER_BLOCK = 1000


def find_shared_groups(rows: DataFrame, group: str, member: str) -> DataFrame:
    """Return distinct (grp, member, group_size, least_member) for groups with multiple members."""
    memberships = rows.selectExpr(f"{group} AS grp", f"{member} AS member").distinct()
    groups = aggregate(
        memberships, ["grp"], group_size="count(*)", least_member="min(member)"
    )
    return materialize(
        skew_safe_join(
            memberships, materialize(groups.where("group_size > 1")), ["grp"]
        )
    )


def assign_clusters(memberships: DataFrame) -> DataFrame:
    """Return each member's ``cluster_id`` (its component's minimum member) and ``cluster_size``."""
    star_edges = memberships.where("member != least_member")
    labels = label_connected_components(
        star_edges.selectExpr("member AS a", "least_member AS b")
    )
    clusters = aggregate(
        labels, ["label"], cluster_id="min(node)", cluster_size="count(*)"
    )
    return skew_safe_join(labels, materialize(clusters), ["label"]).selectExpr(
        "node AS member", "cluster_id", "cluster_size"
    )


def count_neighbours(
    memberships: DataFrame, max_small_group_size: int = MAX_SMALL_GROUP_SIZE
) -> DataFrame:
    """Return the exact number of distinct ``partners`` that share a group with each member."""
    small_groups = memberships.where(f"group_size <= {max_small_group_size}")
    large_groups = memberships.where(f"group_size > {max_small_group_size}")
    member_lists = aggregate(small_groups, ["grp"], roster="collect_list(member)")
    pairs = (
        member_lists.selectExpr("roster", "explode(roster) AS member")
        .selectExpr("member", "explode(array_remove(roster, member)) AS partner")
        .distinct()
    )
    if large_groups.isEmpty():
        return aggregate(pairs, ["member"], partners="count(*)")

    # Members with the same set of large groups share a signature (the ``kind`` column), which is a
    # 128-bit hash of that set.
    set_hash = (
        "struct(bit_xor(xxhash64(1, grp)) AS high, bit_xor(xxhash64(2, grp)) AS low)"
    )
    signatures = materialize(aggregate(large_groups, ["member"], kind=set_hash))
    signature_groups = materialize(
        aggregate(
            skew_safe_join(large_groups, signatures, ["member"]),
            ["kind", "grp", "group_size"],
            kind_size="count(*)",
        )
    )
    member_counts = skew_safe_join(
        signatures, _count_large_group_members(signature_groups), ["kind"]
    )
    large_counts = member_counts.selectExpr("member", "reach - 1 AS n")
    small_counts = _exclude_large_group_pairs(
        pairs, signatures, signature_groups
    ).selectExpr("member", "1")
    return aggregate(large_counts.union(small_counts), ["member"], partners="sum(n)")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, label) for each node in the edges (a, b), labelled by a node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each iteration maps every node to the lowest-hashed node among itself and its neighbours. Each
    new seed removes a constant fraction of the nodes regardless of topology, so long chains take
    O(log n) iterations over a shrinking edge set. Each seed is used twice, which is enough to
    contract a star of any size.
    """
    mappings = []
    for iteration in count():
        seed = iteration // 2
        adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        ranks = (
            f"struct(xxhash64({seed}, {c}) AS rank, {c} AS id)"
            for c in ("node", "other")
        )
        mapping = materialize(
            aggregate(adjacency, ["node"], label=f"min(least({', '.join(ranks)})).id")
        )
        mappings.append(mapping)
        for end in ("a", "b"):
            edges = skew_safe_join(
                edges,
                mapping.selectExpr(f"node AS {end}", f"label AS new_{end}"),
                [end],
            )
        contracted_edges = edges.where("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(contracted_edges.distinct())
        if edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS label", "label AS final")
        joined = skew_safe_join(mapping, final_labels, ["label"], "left")
        labels = materialize(
            joined.selectExpr("node", "coalesce(final, label) AS label")
        )
    return labels


def _count_large_group_members(signature_groups: DataFrame) -> DataFrame:
    """Count the distinct members across each signature's large groups.

    Takes the size of its largest group and adds the members found only in its other groups.
    """
    largest_groups = materialize(
        aggregate(
            signature_groups,
            ["kind"],
            home="max(struct(group_size, grp)).grp",
            n="max(group_size)",
        )
    )
    other_groups = (
        skew_safe_join(signature_groups, largest_groups, ["kind"])
        .where("grp != home")
        .select("kind", "home", "grp")
    )
    candidates = signature_groups.selectExpr("grp", "kind AS other", "kind_size AS n")
    extra_neighbours = (
        _block_join_on_group(other_groups, candidates)
        .select("kind", "home", "other", "n")
        .distinct()
        .join(
            signature_groups.selectExpr("grp AS home", "kind AS other"),
            ["home", "other"],
            "left_anti",
        )
    )
    partial_counts = largest_groups.select("kind", "n").union(
        extra_neighbours.select("kind", "n")
    )
    return materialize(aggregate(partial_counts, ["kind"], reach="sum(n)"))


def _block_join_on_group(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``grp``, hashing both sides into blocks so each block pair has its own join key."""
    block_counts = materialize(
        aggregate(right, ["grp"], blocks=f"ceil(count(*) / {KINDS_PER_BLOCK})")
    )

    def add_block_keys(
        rows: DataFrame, signature_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        return skew_safe_join(rows, block_counts, ["grp"]).selectExpr(
            *rows.columns,
            f"pmod(xxhash64({signature_col}), blocks) AS {block_col}",
            f"explode(sequence(0, blocks - 1)) AS {other_block_col}",
        )

    return add_block_keys(left, "kind", "visitor_block", "host_block").join(
        add_block_keys(right, "other", "host_block", "visitor_block"),
        ["grp", "visitor_block", "host_block"],
    )


def _exclude_large_group_pairs(
    pairs: DataFrame, signatures: DataFrame, signature_groups: DataFrame
) -> DataFrame:
    partner_signatures = signatures.selectExpr("member AS partner", "kind AS other")
    pairs = skew_safe_join(pairs, signatures, ["member"], "left")
    pairs = materialize(skew_safe_join(pairs, partner_signatures, ["partner"], "left"))
    overlapping = (
        skew_safe_join(
            materialize(pairs.select("kind", "other").distinct()),
            signature_groups,
            ["kind"],
        )
        .join(
            signature_groups.selectExpr("grp", "kind AS other"),
            ["grp", "other"],
            "left_semi",
        )
        .select("kind", "other")
    )
    return skew_safe_join(
        pairs, materialize(overlapping.distinct()), ["kind", "other"], "left_anti"
    )
