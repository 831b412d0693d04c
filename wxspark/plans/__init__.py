"""End-to-end jobs: each takes (spark, base_dir) and returns the job's table."""
