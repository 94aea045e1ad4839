SELECT * FROM ingested_table
