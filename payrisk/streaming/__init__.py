"""Structured Streaming: landing of the topic, windows, the scoring and profile
sinks, and the application running them side by side."""
