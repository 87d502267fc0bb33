"""The warehouse models, questions, views and reports, and the jobs that run them.

Every job takes ``(spark, tables_dir)``: the folder holding the project tables
(``survey_rows``, ``sighting_rows``, ``landing_files``, ``organism_versions``).
"""
