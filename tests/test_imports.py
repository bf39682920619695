import os
import subprocess
import sys

CODE = """
import importlib, pkgutil
import postscope
for m in pkgutil.walk_packages(postscope.__path__, "postscope."):
    importlib.import_module(m.name)
from pyspark import SparkContext
assert SparkContext._active_spark_context is None
"""


def test_every_module_imports_without_a_session():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", CODE], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
