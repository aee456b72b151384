"""slopekit: regression analytics on Spark DataFrames.

Load labeled data from landed text files or typed tables, split it
reproducibly into training and test parts, fit no-intercept linear models by
full-batch gradient descent and monotone (isotonic or antitonic) curves by
pool-adjacent-violators, score rows at scale, measure mean squared error, and
save models and prediction reports.

Subpackages:

- ``sources``: table and landed-text readers, model and report writers.
- ``functions``: Column expressions (text parsers, hash splits, validity).
- ``operators``: DataFrame operators (latest delivery, moments, gradient
  descent, monotone fits, interval scoring, model catalog).
- ``plans``: end-to-end jobs and named queries built from the operators.
- ``streaming``: Structured Streaming ingest, upsert and scoring.
"""

import sys

from pyspark import cloudpickle

# Python workers receive this package's functions by value, so executors need
# not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
