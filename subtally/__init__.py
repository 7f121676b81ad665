"""PySpark warehouse, reporting and billing jobs for a subscription business.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` reads and writes tables, and ``plans`` and ``streaming`` compose them
into jobs that a scheduler can call.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
