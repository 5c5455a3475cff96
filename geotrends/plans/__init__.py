"""Whole batch jobs built from the operators."""
