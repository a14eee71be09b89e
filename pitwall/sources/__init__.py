"""Feed declarations, readers for feed tables and drop folders, and the SQL
catalog of raw tables."""
