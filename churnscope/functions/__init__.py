"""Column-level helpers built from Spark's own expressions."""

from churnscope.functions.scalar import *
