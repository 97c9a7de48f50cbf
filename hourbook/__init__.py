"""hourbook: plan-versus-actual analytics on Spark.

The library turns an activity log (hours studied per day and subject, with a
target per entry) and an effective-dated schedule of target hours into
weekly and per-period attainment reports, day-by-day target calendars that
know about weekends and public holidays, and the chart-ready tables behind
them.  Everything is a DataFrame-to-DataFrame function built from Spark's own
operators, keyed by learner so that one job covers any number of learners.
"""

__version__ = "0.1.0"
