"""Load jobs: validate result files, ingest them into the fragment table, and maintain the table."""
