"""Data sources and sinks: schema definitions, readers, file formats and the output store."""
