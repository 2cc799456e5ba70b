"""Training-data preparation: deduplication, token counting, quality rules,
source mixing, licence scans and token files over a table of documents."""
