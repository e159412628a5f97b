import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Spark's Python workers import the package too
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

from larder.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="larder-llm-tests")


# Made up for the tests: texts of every awkward kind, with repeated rows and keys.
ODD_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "one two three four five six",
    "One TWO three four five six",
    "one two three four five six",
    "Größe ñandú 日本語 😀 " * 3,
    "long words " * 5000,
    "x" * 20000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with null sources and extra columns that clash with the results' names."""
    rows = [(i, t, None if i % 3 == 0 else f"s{i % 2}", "x", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += rows[:2] + [(None, "null key", "s1", "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string, size int")
