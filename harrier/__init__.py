"""harrier: find targeted malware campaigns in endpoint detection logs with Spark.

The library turns antivirus detection events into a host-by-family matrix,
learns latent vectors with ALS, clusters the families with k-means and flags
the clusters whose victims share a single industry or a single country.
Every step is a DataFrame-to-DataFrame operator, so the same building blocks
work on any entity-by-item event log.

Layout:
    functions/  column expressions (family names, sentinels, vectors, text forms)
    sources/    readers and writers (tables, raw log files, text stores, versioned tables)
    operators/  table operators (indexing, interactions, factors, clustering, matching)
    plans/      composed jobs and the named queries built from them
    streaming/  Structured Streaming versions of the incremental jobs
"""

from harrier.config import PipelineConfig

__all__ = ["PipelineConfig"]
__version__ = "0.1.0"
