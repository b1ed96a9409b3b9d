"""loanrisk: mortgage credit-loss analytics on Spark.

DataFrame-in, DataFrame-out operators that fold a loan-month performance
panel into a loan table, fit and validate default and loss-severity models,
and compute lifetime expected credit loss, stress-test loss paths and
tail-risk measures.  ``loanrisk.plans`` holds the end-to-end jobs.
"""

__version__ = "0.1.0"
