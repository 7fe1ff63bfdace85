"""Readers and writers: input tables, report folders and exports."""
