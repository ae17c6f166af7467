"""End-to-end batch jobs. Each reads its input, writes persistent tables and is safe to rerun."""
