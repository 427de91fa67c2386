"""Input tables, persisted state, working folders and extract files."""
