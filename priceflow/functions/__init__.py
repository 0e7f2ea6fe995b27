"""Column functions for parsing scraped text. Malformed input returns null instead of raising an error."""
