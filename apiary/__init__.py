"""Bee-health warehouse on Spark.

Reusable DataFrame operators for loading survey and sighting feeds, cleaning them,
building a checked star schema (date, location and versioned organism dimensions plus an
observation fact), publishing clear and pseudonymized views, and answering the county
questions about bee health.  Everything runs on Spark SQL built-ins and Structured
Streaming.

Sub-packages:

* ``functions``  - column expressions (keys, dates, code tables, lenient numbers)
* ``operators``  - DataFrame-to-DataFrame building blocks (cleaning, reshaping, joins,
  data-quality checks)
* ``sources``    - reading landed files and the project tables, writing tables
* ``plans``      - the warehouse models, questions, views and reports composed from them
* ``streaming``  - continuous ingestion and warehouse refresh
"""

__version__ = "0.1.0"
