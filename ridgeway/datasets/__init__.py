"""Per-dataset validation rules, category encodings and models, shared by queries, batch jobs and streaming jobs."""
