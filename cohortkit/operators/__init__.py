"""Reusable DataFrame building blocks for cohort analytics."""
