"""Structured Streaming jobs: landing, replay and stateful feed processing."""
