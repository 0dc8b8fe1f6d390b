"""smogline: air-quality analytics on Spark.

Captured provider batches and payloads become deduplicated station readings
and forecasts; staging cleans and unifies them; models derive daily city
statistics, rolling means, AQI health categories and z-score anomalies; serving
queries and data-quality checks read the results.  Every step is a function
from DataFrames to DataFrames, so the same code runs in batch jobs and inside
Structured Streaming micro-batches.
"""

DEFAULT_AS_OF = "2027-01-01T00:00:00Z"
