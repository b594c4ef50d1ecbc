"""commitlens: commit-history ingestion and activity analytics on Apache Spark.

The library turns replayed pages of a paged commit service into a stored
commit table and answers activity questions over it: who commits most, who
has the longest span of activity, when in the week work happens, and how
identities, repositories and forks relate.  Every job is a DataFrame plan;
nothing collects commit rows to the Spark driver.

Layout:

* ``functions``  column expressions (ISO-8601 parsing, wall clocks, hour blocks)
* ``sources``    table readers and decoding of paged JSON responses
* ``operators``  DataFrame -> DataFrame transformations
* ``plans``      jobs that read the tables from a folder and run an operator
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
