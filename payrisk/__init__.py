"""payrisk: does the way people pay their bills predict later debt?

A Spark-native engine that cleans bill payments, attaches each payer's debt
records, cuts payment histories into debt-delimited stories, derives delay,
severity and trend features per story, and scores those features as debt
predictors (ROC, F1, kappa) for every reporting source in one plan.

Everything is written with the DataFrame API so that Catalyst and adaptive
query execution plan the work; see ``README.md`` for the module map.
"""

__version__ = "0.1.0"
