"""Declared schemas, table readers and writers, and the model store."""
