"""Batch jobs. Each reads its input paths and writes named tables to an output directory.

Rerunning a job overwrites those tables and leaves the rest of the directory unchanged.
"""
