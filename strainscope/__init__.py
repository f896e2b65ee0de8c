"""Find targeted malware campaigns in endpoint detection logs with Spark.

The pipeline builds a host-by-family matrix from the logs, factorises it into one vector per family,
clusters the vectors, and reports the clusters confined to a single industry or country as findings.
"""

__version__ = "0.1.0"
