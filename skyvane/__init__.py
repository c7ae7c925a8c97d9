"""skyvane: location-based weather analytics as Spark DataFrame jobs.

Two families of jobs make up the library:

* forecast lookups: snap each requested point to its nearest named site,
  normalise loosely written dates and hours, and join the three models'
  precomputed hourly predictions;
* weather series: turn raw weather requests into fetch specifications,
  choose the newest stored provider response for each, and expand its
  arrays into rows in local time.

Every operator takes and returns DataFrames and uses built-in Spark
expressions, so Catalyst can prune, push down and code-generate the plan.
"""

__version__ = "0.1.0"
