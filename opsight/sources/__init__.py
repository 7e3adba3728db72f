"""Readers of the raw inputs: log lines, metric replies, alert deliveries and business tables."""
