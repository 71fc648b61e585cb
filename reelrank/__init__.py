"""reelrank: a Spark-native recommendation and interaction-analytics library.

Every job is a plain function from DataFrames (or a folder of tables) to
DataFrames, so Catalyst sees one declarative plan per job:

* ``sources``    - declared-schema readers and writers (Parquet, CSV, JSON messages, models)
* ``functions``  - column expressions shared by the operators (title cleaning, UTC formatting,
                   numbering within groups, exact distributed selection)
* ``operators``  - catalogue cleaning, audits, splitting, content vectors, hybrid ranking,
                   evaluation, factor models, item similarity and graph analytics, reports
* ``streaming``  - the rating stream, stream recommendations and the recommendation log
* ``plans``      - the whole jobs: preprocess, train-rank-evaluate, graph export, dashboard, stream
"""

__version__ = "0.1.0"
