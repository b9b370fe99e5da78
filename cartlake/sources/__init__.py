"""Data sources and sinks: topics, the lake, view folders and point stores."""
