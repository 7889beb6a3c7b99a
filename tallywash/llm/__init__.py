"""Operators that turn a web crawl into training data for a language model.

This package depends on the library's shared helpers; nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed. Task code imports individual
# functions from sibling modules, since pickling a whole module would pull in all its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
