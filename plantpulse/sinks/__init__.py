"""Sinks: day-partitioned tables in the catalog or in folders, JDBC tables,
the quarantine table and the topic."""
