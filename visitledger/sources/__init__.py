"""Readers and writers: deployment tables, raw feed files and the stored fact."""
