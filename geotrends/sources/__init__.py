"""Readers and writers of the tables and streams the jobs use."""
