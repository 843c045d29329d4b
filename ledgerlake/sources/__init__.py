"""Readers and writers: landed feeds, landing CSV files, stored tables, exports."""
