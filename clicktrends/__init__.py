"""clicktrends: click-log analytics on Spark.

Reads landing trees of JSON click logs, cleans publisher ids and file times
into a day-partitioned clean table, ranks publishers, exports the top-five
daily report as CSV and smooths each winner's daily series with a Gaussian
kernel. Every step is a DataFrame transformation built from Spark's own
expressions, so the same code runs on a laptop or a cluster.

Layout: ``functions`` (Column -> Column), ``sources`` (readers and writers),
``operators`` (reusable DataFrame operators), ``plans`` (the reports and
jobs), ``streaming`` (the same jobs over a file stream), ``runners``
(reports over a folder of tables). ``python -m clicktrends`` runs the batch
job from a shell.
"""

__version__ = "0.1.0"
