"""Batch jobs. Each takes directory paths, commits one new version of its output, and returns that version.

An interrupted job commits nothing and is safe to rerun.
"""
