"""Readers and writers: tables, CSV corpora, archives, topics, rows by key."""
