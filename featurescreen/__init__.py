"""Feature screening for wide tables with a binary label, on Spark DataFrames.

Profiles columns, measures the lift of tag values, bins features (equal frequency or chi-square
merging), computes weight of evidence, information value and correlations, selects features with
a recorded reason for every drop, and trains, explains and evaluates a boosted-tree baseline.
"""

import sys

from pyspark import cloudpickle

from featurescreen.config import ScreenConfig

# The few Python functions that run inside tasks (chi-square merging, tree Shapley values, streaming
# state) are shipped with the task by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ScreenConfig"]
