"""Named jobs over a folder of stored tables; each returns a DataFrame."""
