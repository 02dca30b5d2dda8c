"""Incremental forms of the counting, intake, outcome and ingest jobs.

Each job is a Structured Streaming query with a checkpoint, so a restart
resumes after the last committed micro-batch and never loses or repeats
input.  Results that must be updated in place are keyed change logs (see
``versioned``): every micro-batch writes only its changed rows under its own
batch id, readers take the newest rows per key, and a re-executed batch
rewrites the same folder, so readers only ever see committed batches.
"""
