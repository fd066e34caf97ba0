"""cinerate: rating analytics and recommendation on Spark DataFrames.

Given a table of (user, item, rating) rows the library profiles how users and
titles are rated, predicts unseen ratings with five predictors (global mean,
per-user mean, per-item mean, a normalized-deviation baseline and its smoothed
form), scores them by mean absolute error, checks data quality, parses
uploaded rating and catalogue files, keeps streaming aggregates up to date and
recommends unrated titles to new viewers.

Every function builds a lazy DataFrame plan; nothing is collected to the
Spark driver except single scalars where a job must decide something (for
example which version of a stored table is current).
"""

__version__ = "0.1.0"
