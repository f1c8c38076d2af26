"""Batch jobs that move data between the zones of a lake. Every job is safe to rerun after an interruption."""
