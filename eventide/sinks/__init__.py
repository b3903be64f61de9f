"""Writers: delimited lines and routed folders, topic payloads, key-value upserts, document indexing,
JDBC appends and user-written sinks, in batch and per streaming micro-batch."""
