"""DataFrame -> DataFrame operators over messages and tables."""
