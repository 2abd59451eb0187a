"""Readers and writers: Parquet input tables and gzip tab-separated exports."""

from genedup.sources.tables import read_input, read_inputs
from genedup.sources.tsv import read_tsv, write_tsv_gzip

__all__ = ["read_input", "read_inputs", "read_tsv", "write_tsv_gzip"]
