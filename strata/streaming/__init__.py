"""Structured Streaming: broker records to bronze and the raw-to-silver event flow."""
