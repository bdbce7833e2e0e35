"""setweave: daily workforce exports merged into per-team reports on Spark.

A batch is one folder of export files for one site and report day, plus a
roster text naming sets of accounts. The library recognises each export by
its content, cleans hidden characters, picks the newest file of each of the
four feeds (on-duty, productivity, utilisation rate, accuracy), keeps the
rows of every set's accounts and lays the four feeds side by side by
position, with audits of every change. All jobs are DataFrame plans over
whole tables, so one run covers any number of batches.
"""

from setweave.tables import Tables, read_tables

__all__ = ["Tables", "read_tables"]
