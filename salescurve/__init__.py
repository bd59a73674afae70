"""Extract, analyse and forecast ticket sales of campaigns that end on a fixed date."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
