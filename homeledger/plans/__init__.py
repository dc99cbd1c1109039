"""Runnable jobs: each reads tables, composes operators and commits its output."""
