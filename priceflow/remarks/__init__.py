"""Extract units from site footnotes (remarks) with a language model."""
