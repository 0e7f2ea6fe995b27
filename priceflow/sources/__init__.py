"""I/O for the price store, scratch tables, spreadsheets, JSON records and the web."""
