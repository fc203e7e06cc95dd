"""Structured Streaming jobs: continuous file ingest, append-only consumers,
near-real-time upsert of till lines and live stock."""
