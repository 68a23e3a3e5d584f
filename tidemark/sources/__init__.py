"""Readers and writers: bar files, topic records, the model registry."""
