"""Operators that prepare text corpora for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

- Input column names are passed as parameters, and other columns may have any name.
- Operators that return their input rows preserve the input columns, overwriting only those that
  share a name with an output column.
- An empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor reruns only its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it need not be installed on executors. Executor-side code must import
# functions and classes from sibling modules by name, and must not import from the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
