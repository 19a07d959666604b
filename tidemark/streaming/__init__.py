"""Structured Streaming jobs. Each ``start_*`` function takes a streaming
DataFrame plus output and checkpoint folders and returns the started query;
outputs are exactly-once (file sinks, or per-batch overwrites in
``foreachBatch``) so a retried or restarted micro-batch writes nothing twice."""
