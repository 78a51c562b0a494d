"""Reading and writing tables, and turning landed API pages into records."""
