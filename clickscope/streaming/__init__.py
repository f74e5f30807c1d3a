"""Structured Streaming versions of the ingest and of three running reports.

Every query reads the raw action log as a stream of arriving Parquet files,
keeps its progress in a checkpoint folder, and can be stopped and restarted
at any time: a restart resumes from the saved offsets and state, and every
sink is either Spark's exactly-once file sink or a per-batch overwrite keyed
by the batch id, so a replayed batch never adds rows twice.
"""
