"""Readers and writers: stored tables, captured pages, staging files, raw store and marts."""
