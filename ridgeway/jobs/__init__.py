"""Batch jobs that read from input paths and write to an output directory.

Each job writes invalid input to a `quarantine` table with a rejection reason and returns its `JobOutput`.
Jobs are idempotent: rerunning on the same directory resumes an interrupted run and leaves completed output unchanged.
"""
