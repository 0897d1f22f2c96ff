"""Jobs: each reads stored tables from a data folder and returns a result DataFrame."""
