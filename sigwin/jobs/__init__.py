"""End-to-end jobs that take DataFrames and write tables, quarantined records and reports to an output directory."""
