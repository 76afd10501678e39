"""Text preprocessing for language-model training: extraction, cleaning, deduplication and packing.

The rest of homeledger does not depend on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
