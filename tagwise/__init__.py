"""tagwise: Spark jobs over the tables of a mentoring question-and-answer site.

The package loads and validates the site's tables, builds per-mentor feature
tables and decision trees, ranks tags and derives user-tag ratings, mines
frequent tag sets and association rules, and scores neighbourhood and
latent-factor recommenders.  Every job is a DataFrame plan that Spark
partitions and shuffles; only bounded values (a handful of target ids, model
sizes, scalars) ever reach the Spark driver.
"""

__version__ = "0.1.0"
