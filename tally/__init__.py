"""tally: text, access-log and typed-table analytics as Spark jobs.

Subpackages:

* `tally.functions`: Column expressions (tokenizers, log fields, routing rules,
  strict integer parsing, predicates).
* `tally.sources`: inputs and outputs (tables, text, the table catalog,
  comma-separated loading, text and bucketed sinks).
* `tally.operators`: DataFrame-to-DataFrame operators (word statistics, log
  operators, ranking, table reconciliation, sketches, user code).
* `tally.plans`: complete jobs over the input tables, one function each.
* `tally.streaming`: the streaming forms of the jobs.

``python -m tally list`` and ``python -m tally run <job> <data_dir>`` run jobs
from a shell.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions this package runs inside Python workers (Arrow-batched operators,
# user-code runners) are shipped by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
