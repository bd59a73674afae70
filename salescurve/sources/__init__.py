"""Input readers that enforce declared schemas, and writers for files and tables."""
