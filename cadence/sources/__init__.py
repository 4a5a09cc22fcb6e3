"""Sources: tables by folder or catalog name, seeds, topics and file listings."""
