"""Structured Streaming: files land continuously and the results stay current."""
