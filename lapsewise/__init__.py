"""Churn and retention analytics on Spark.

From a subscription service's raw tables (generations, subscriptions,
purchases, payment attempts, signup answers and labels) the package builds
per-user features, trains a two-stage churn model of boosted trees, explains each
score with tree Shapley values and turns scores into retention offers.
Every step is a DataFrame job, so the work partitions by user across a
cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on the workers travel there by value, so executors need no
# installed copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
