"""Column expressions for bands, labels, HR attributes and arithmetic that tolerate invalid data."""
