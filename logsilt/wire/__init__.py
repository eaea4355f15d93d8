"""Executor-side helpers for wire formats that Spark cannot read natively."""
