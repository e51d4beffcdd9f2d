"""Structured Streaming jobs: settlement with per-account state (``settle``),
ingest, end-to-end topic settlement and compaction (``logs``), reports kept per
micro-batch (``counts``), and stored tables replayed as streams (``replay``)."""
