"""End-to-end jobs: daily extraction, loads, mart builds and the daily run."""
