"""wayline: transport analytics on Spark DataFrames.

Two families of jobs share this package:

* airline on-time records: raw text lines are cleaned into typed tables,
  summarised, turned into an airport graph and used to train arrival-delay
  classifiers with Spark ML;
* bike-share trips: raw CSV rows are landed as current trips and turned into a
  directed property graph of stations for degrees, PageRank, shortest paths,
  weak and strong components, motif search and same-bike round trips.

Every function takes and returns DataFrames built on the caller's session; row
data stays inside Spark.  Python drives plans and the few iterative loops.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
