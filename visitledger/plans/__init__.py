"""End-to-end jobs (report refresh, bulk load) and the named queries."""
