"""Validation of incoming scraped prices and the product spreadsheet. This package does not write to the store."""
