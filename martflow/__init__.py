"""martflow: app and clickstream log marts on Spark.

The package cleans raw delimited app logs, decodes their JSON and encrypted
fields, joins them to the theme catalog and publishes day-partitioned marts.
It also covers column extracts, typed ingest of ragged text, grouping, pivot
and unpivot, log routing and archiving, micro-batch processing of keyed
message streams and a small logistic-regression workflow.

Everything is expressed with the DataFrame, SQL, Structured Streaming and
MLlib APIs so that Catalyst plans it and executors run it; there are no
Python UDFs on the data path.

Layout:

- ``functions``: column expressions (text rules, JSON fields, decryption).
- ``sources``: readers, writers, partition registration, shared work folders.
- ``operators``: row-level cleansing, the dimension join, grouping, reshaping.
- ``plans``: end-to-end jobs and reports over the tables.
- ``streaming``: keyed message streams and continuous marts.
- ``ml``: features, logistic regression, model persistence, LIBSVM vectors.
- ``logs``: routing, rendering and archiving of log-record tables.
"""

__version__ = "0.1.0"
