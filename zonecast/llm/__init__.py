"""Text corpus preparation for language model training. See ``README.md`` in this directory for a guide.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

from zonecast import errors

# Pickle task code by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(errors)
