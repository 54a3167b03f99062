"""Data quality checks on staged and deployed tables: keys, orphans, column rules, movement dates."""
