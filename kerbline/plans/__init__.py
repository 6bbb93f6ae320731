"""End-to-end pipelines: publishing jobs, daily workflow, exploration and partitioned storage."""
