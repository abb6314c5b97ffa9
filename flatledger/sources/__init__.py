"""Readers and writers for day-partitioned tables, versioned tables, the price history and JDBC."""
