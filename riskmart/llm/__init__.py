"""Operators that turn a web crawl into training data for language models.

Shared conventions:

* Each operator reads only its documented input columns and returns the id plus its output columns,
  so extra input columns never cause name collisions.
* Null text is treated as an empty string, and empty input produces empty output.
* Texts are never truncated, regardless of length.
* Intermediate results are staged under ``spark.checkpoint.dir``, so losing an executor only reruns
  in-flight tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
