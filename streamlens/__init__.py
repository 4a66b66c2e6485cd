"""streamlens: event-stream analytics as composable Spark DataFrame jobs.

Every public function takes and returns DataFrames (or writes them), so jobs
compose with ``df.transform`` and run unchanged from a laptop to a cluster.
Planning, state and execution are left to Spark: the library declares what
to compute and keeps Python on executors only where a result is a true
recurrence that no built-in expression states.
"""

__version__ = "0.1.0"
