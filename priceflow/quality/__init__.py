"""Data quality checks: database-style constraints and rules that constraints cannot express."""
