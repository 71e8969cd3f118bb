"""The star schema: table definitions, storage, and the jobs that create and load the tables."""
