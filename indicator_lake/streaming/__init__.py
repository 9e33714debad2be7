"""Streaming jobs: continuous ingest, running counts, a live curated table, ready-marker refresh
and late-file alerts. Each reads a file stream with Structured Streaming and keeps its progress
in a checkpoint folder, so a restarted query neither skips nor repeats a file."""
