"""tagcast: hashtag recommendation by correlated cross-occurrence on Spark.

The library turns raw social posts (or any table of ``(row, item)``
interactions) into per-modality signals, learns which signals predict which
primary items by log-likelihood-ratio scoring with repeatable down-sampling,
stores the model as Parquet tables and produces top-k recommendations for
whole tables or live streams.

Sub-packages:

* ``functions``  - Column helpers: text cleaning, tokenising, hashing.
* ``sources``    - Readers and writers: search responses, live feed, pair files.
* ``operators``  - DataFrame-to-DataFrame operators: posts, interactions, CCO
  training, model tables and scoring.
* ``plans``      - End-to-end jobs over a folder of input tables.
* ``streaming``  - Structured Streaming jobs over the live feed.
"""

__version__ = "0.1.0"
