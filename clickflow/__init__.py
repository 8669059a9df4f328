"""clickflow: click-through-rate data work as Spark DataFrame jobs.

The package profiles impression logs, repairs missing values and outliers,
builds vocabularies and feature encodings, balances and splits data into
folds, imports and exports training records, and trains, scores and
cross-validates feature-interaction click models.

Layout:

* ``sources``    - readers and writers (tables, delimited feeds, records).
* ``functions``  - reusable column expressions.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``model``      - the interaction model: per-task arithmetic, scoring, training.
* ``plans``      - end-to-end jobs that take ``(spark, data_dir)``.
* ``streaming``  - Structured Streaming jobs.
"""

__version__ = "0.1.0"
