"""Training-data operators: quality, duplicates, tokens, archives, licenses, languages, scoring."""
