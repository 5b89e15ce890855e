"""Reading and writing: files, catalog tables, relational databases and topic feeds."""
