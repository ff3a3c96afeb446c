"""Identity resolution: cluster accounts that likely belong to one person, using shared orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderdock.operators import graph

# All guest checkouts share this account, so it is excluded from identity matching.
GUEST_CUSTOMER_ID = 1


def build_identity_clusters(
    changes: DataFrame, guest_id: int = GUEST_CUSTOMER_ID
) -> DataFrame:
    """Return the cluster ID, cluster size and direct link count for each linked customer."""
    order_owners = changes.where(f"op != 'D' AND customer_id != {guest_id:d}")
    memberships = graph.find_shared_groups(
        order_owners, group="order_id", member="customer_id"
    )
    return (
        graph.assign_clusters(memberships)
        .join(graph.count_neighbours(memberships), "member")
        .selectExpr(
            "member AS customer_id",
            "cluster_id",
            "cluster_size",
            "partners AS direct_links",
        )
    )
