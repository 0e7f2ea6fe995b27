"""MLlib models trained on stored data, evaluated on held-out rows and saved to the store."""
