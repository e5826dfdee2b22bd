"""Readers and writers: parquet tables, the gzip text archive, CSV register
dumps and names, baseline tables and the live topic."""
