"""Change data capture (CDC) for the source order table: replication, history and analytics."""
