"""Jobs: whole runs over a folder of landed tables, and the writers that
publish raw tables, staging views, the daily table and the marts."""
