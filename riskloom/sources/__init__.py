"""Table readers, stream sources, replay-safe sinks and the model store."""
