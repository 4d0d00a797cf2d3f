"""Operators that prepare web text for language-model training.

Nothing else in the library imports this subpackage. Its task code travels to the
executors with each job, so they need only its dependencies installed.
"""

import sys

from tilefactor.config import ship_by_value

ship_by_value(sys.modules[__name__])
