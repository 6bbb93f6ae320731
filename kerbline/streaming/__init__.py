"""Structured Streaming jobs that incrementally maintain stored tables from rentals and updates.

Rentals can arrive weeks late and must not be dropped, so no job sets a watermark. Spark's state
store holds one row per day. State that would grow with data volume is kept in the stored table
instead, and each micro-batch writes only its own rows.

Each job stores its checkpoint inside its table's folder. Restarting with the same folder resumes
from the checkpoint, and replaying a micro-batch is idempotent.
"""
