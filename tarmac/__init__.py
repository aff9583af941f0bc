"""tarmac: airline arrival-delay analytics and forecasting on Spark.

The package reads monthly delay reports, nonstop segment totals and the aircraft
type lookup, and turns them into summaries, distributions, rankings, data-quality
reports, clean published tables and linear and random-forest delay forecasts.
Every operator takes and returns DataFrames, so the work stays on the cluster.

Layout:

* ``tarmac.sources``   - declared schemas, readers and table writers
* ``tarmac.functions`` - reusable Column expressions
* ``tarmac.operators`` - DataFrame to DataFrame operators
* ``tarmac.plans``     - end-to-end reports, forecasts and batch jobs
* ``tarmac.streaming`` - Structured Streaming ingestion
"""

__version__ = "0.1.0"
