"""Operators for preprocessing language model training corpora.

No other part of the library depends on this package. Unless an operator documents otherwise:

* null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
* each text is loaded in full, so task memory scales only with the longest single text;
* every input row gets a result, even with a duplicate or null id; empty input gives empty output;
* added columns overwrite existing columns of the same name, and all other columns are preserved.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
