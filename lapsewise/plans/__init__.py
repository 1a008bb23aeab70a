"""Jobs that read a folder of tables and run operators, models and rules end to end."""
