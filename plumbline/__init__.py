"""plumbline: layered order-analytics tables and their data-quality jobs on Spark.

Every job is a DataFrame plan over the delivered parquet tables: staged and
mart models, profiles, detectors with graded severity, assertions, fault
plants and repairs, lineage reach over declared edges, and roll-ups of load
logs, diagnosis call logs and findings.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
