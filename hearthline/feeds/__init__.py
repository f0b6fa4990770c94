"""Feed files and feed snapshots: download selection, record parsing, the file ledger and data quality checks."""
