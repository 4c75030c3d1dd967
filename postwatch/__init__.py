"""postwatch: Spark jobs that track who social-media posts talk about.

Posts landed from a site's API, and the message log that links the live
consumers, are read as Spark DataFrames (batch or Structured Streaming).
The jobs tag posts with tracked people, count mentions, total engagement,
report linked sites, train and apply a sentiment classifier and summarise
capture windows.  Every job is a DataFrame -> DataFrame function so the same
code serves batch reports and streaming queries.
"""

__all__ = ["session", "schemas"]
