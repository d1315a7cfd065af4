"""Sources: landed text files, message topics, database tables and a seeded generator."""
