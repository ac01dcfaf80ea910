"""churnkit: customer segmentation and churn analytics as Spark DataFrame operators.

The package is organised by what a data team runs:

* ``sources``    - readers for the bank's raw exports and feeds, and table sinks.
* ``functions``  - column expressions shared by the operators (keyed random
  numbers, distribution tails, exact running totals).
* ``operators``  - DataFrame-in, DataFrame-out building blocks: cleaning,
  description, panels, segmentation, models, evaluation, drift and profit.
* ``plans``      - end-to-end jobs over a folder of tables, each a function of
  ``(spark, tables_dir)`` returning the result DataFrame.
* ``streaming``  - Structured Streaming jobs (movement ingest, drift monitor,
  segment tracking) that survive a stop and restart through checkpoints.
"""

__version__ = "0.1.0"
