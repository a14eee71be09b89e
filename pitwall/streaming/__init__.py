"""File-stream ingestion of drops with checkpoints."""
