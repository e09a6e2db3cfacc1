"""tessa: Spark-native analytics for rental-housing data, text corpora and networks.

Subpackages:

- ``sources``: declared table schemas, readers and writers.
- ``functions``: column expressions and small per-row helpers.
- ``operators``: composable ``DataFrame -> DataFrame`` building blocks.
- ``plans``: end-to-end jobs built from the operators, one function per report.
- ``streaming``: Structured Streaming jobs.
"""

__version__ = "0.1.0"
