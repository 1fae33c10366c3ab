"""Data sources and sinks: topics, delivered files, landing directories and tables."""
