"""Transit demand analytics and forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so executors do not need this package installed. Classes used
# inside tasks must therefore contain only numerical logic and no DataFrame code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
