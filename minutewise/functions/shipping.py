"""Ship this package's task code to executors with the tasks themselves.

Grouped-map and batch functions run in Python workers on executors. Registering the package for
pickling by value sends the functions' code along with each task, so executors need no copy of
the package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_package() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["minutewise"])
        _done = True
