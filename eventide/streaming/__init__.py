"""Structured Streaming jobs: word counts with saved progress, stateful order and login monitors with
event-time timers, stream-stream reconciliation, and late-data outputs."""
