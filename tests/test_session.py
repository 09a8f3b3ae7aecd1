"""A session started outside the package's folder can run the package's functions in its workers."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
PROGRAM = f"""
import sys
sys.path.insert(0, {ROOT!r})
from strandworks.session import build_session
from strandworks.functions import kmers
spark = build_session("local[2]", 2)
def run(batches):
    from strandworks.functions import kmers
    for batch in batches:
        yield batch
print("rows", spark.range(10).mapInPandas(run, "id long").count())
"""


def test_workers_find_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", PROGRAM], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=200)
    assert "rows 10" in done.stdout, done.stderr[-2000:]
