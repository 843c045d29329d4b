"""Jobs that write tables: landing, silver and gold refreshes, incremental loads."""
