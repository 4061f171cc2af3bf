"""Jobs of (spark, data_dir): read the tables of one folder, compose operators, return a DataFrame."""
