"""Distributed low-rank factorization of ratings tables on Apache Spark.

The package learns user and title factor vectors by stochastic gradient descent
over conflict-free tiles of the ratings matrix (DSGD), and provides the data
work around it: parsing raw rating exports, cleaning and indexing ids, loss
reports, scoring, recommendations and streaming ingestion.
"""

__version__ = "0.1.0"
