"""Structured Streaming runners: checkpointed sinks, rejected outputs, bounded runs."""
