"""Streaming: the report kept current while holdings arrive."""
