"""postscope: a Spark-native analytics engine for collections of social-media posts.

Every operator takes and returns a DataFrame and runs no action of its own, except where it
writes a sink or fits a model. Importing the package has no side effect.
"""

from postscope.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA

__all__ = ["CLEAN_COLUMNS", "RAW_COLUMNS", "RAW_SCHEMA"]
