"""Lets the tests of this folder import their shared rows and Spark's workers the library."""

import os
import sys

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, HERE)
os.environ["PYTHONPATH"] = os.pathsep.join([os.path.dirname(os.path.dirname(HERE)), HERE, os.environ.get("PYTHONPATH", "")])
