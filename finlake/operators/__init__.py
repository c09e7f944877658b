"""Reports and table maintenance steps, each a DataFrame -> DataFrame function."""
