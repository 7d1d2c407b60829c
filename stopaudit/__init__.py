"""Spark-native toolkit for auditing group differences in traffic-stop outcomes.

Subpackages
-----------
sources    readers and writers: stop records, crime tables, crime spreadsheets
functions  column expressions: text normalisation, display labels, rate statistics
operators  DataFrame -> DataFrame building blocks: preparation, rates, data quality,
           score metrics, encodings, logistic model, boosted classifier, flagging
plans      named jobs over a data folder, each returning a DataFrame
streaming  Structured Streaming ingest and running counts
"""

from stopaudit.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
