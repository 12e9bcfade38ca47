"""tunepulse: artist mention and audience trends on Apache Spark.

The package turns raw social posts and follower polls into per-artist mention
counts, follower series and ranked reports.  Every job is a DataFrame plan:
batch and Structured Streaming share the same column transforms and differ only
in their source, watermark and sink.

Layout
------
functions   column expressions (text folding, JSON member access, time parsing,
            dictionary matching)
operators   DataFrame -> DataFrame building blocks (feed decoding, dictionary,
            counting, store resolution, ranking, series maths)
sources     table, file and topic readers and the sinks that write results
plans       end-to-end batch jobs that read landed tables by folder
streaming   the same jobs as Structured Streaming queries with checkpoints
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
