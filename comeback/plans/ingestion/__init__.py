"""Jobs that ingest sessions into the nested table and maintain its data quality."""
