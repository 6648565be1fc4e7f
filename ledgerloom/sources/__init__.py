"""I/O layer: statement files, decoders, rule files, persisted tables and scratch storage."""
