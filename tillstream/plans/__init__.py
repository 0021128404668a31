"""Batch plans: backfills, audits and dashboard reports."""
