"""Traffic analytics on Spark.

roadwatch turns vehicle position reports into enforcement and monitoring
reports: speed fines, average speed over a monitored stretch of road, stopped
vehicles (accidents), run-based speed checks, ingest of raw delimited report
files, and feed-quality monitoring.  Every report is a DataFrame-to-DataFrame
function that Catalyst plans; the stream forms run on Structured Streaming.

Subpackages:

* ``sources``   - reading the typed feed, the landed text files and events;
  parsing and validating delimited report lines; CSV and text sinks.
* ``functions`` - column expressions shared by the reports.
* ``operators`` - keyed, ordered sequence operators (gap sessions, last-N
  frames, closed runs, equal-value blocks, running maxima) that split hot keys
  into time chunks so no key has to fit in one task.
* ``plans``     - the reports and jobs built from those operators.
* ``streaming`` - the stream forms of the reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
