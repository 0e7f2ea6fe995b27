"""Run planning: the dates still to extract for each source and the pages to request for them."""
