"""Collocations of dated n-gram count corpora on Apache Spark.

Start with ``wordpairs.jobs`` (one function per query over a folder of tables) or
``wordpairs.plans.collocations`` (the whole query over DataFrames).
"""
