"""Data sources and sinks: exports, stored tables, files, databases and data generators."""
