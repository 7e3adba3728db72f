"""Reusable column expressions and per-group numeric kernels."""
