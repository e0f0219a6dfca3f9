"""Reusable table operators: history, merges, nearest point, sampling and checks."""
