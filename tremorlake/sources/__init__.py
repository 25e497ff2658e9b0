"""Data sources and sinks: input tables, feed documents, topics and the warehouse."""
