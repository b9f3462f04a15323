"""Reading raw datasets, fetching price histories and writing outputs."""
