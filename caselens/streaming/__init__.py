"""Structured Streaming versions of the analyses, with checkpointed progress."""
