"""Readers and writers: Parquet tables, text files, binary files and blobs."""
