"""Readers and decoders that convert files, tables and JSON documents to points."""
