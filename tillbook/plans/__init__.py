"""Jobs that populate the warehouse: the full refresh and the incremental loads between refreshes."""
