"""Structured Streaming loaders: feeds read as file streams, merged into the
warehouse tables with checkpointed progress so a stopped stream restarts
without loss or duplicates."""
