"""Readers and writers: landed feeds, seed files, stored tables and exports."""
