import subprocess
import sys

from pyspark import cloudpickle

from tickloom.llm.encoders import Vocabulary
from tickloom.llm.extraction import main_text
from tickloom.llm.order_minhash import OrderMinHash
from tickloom.llm.packing import best_fit
from tickloom.llm.shingles import NumpyShingleBackend
from tickloom.llm.token_counts import Chunking


def test_executor_code_unpickles_without_tickloom_installed():
    pickled = cloudpickle.dumps(
        [Vocabulary, Chunking, main_text, OrderMinHash, best_fit, NumpyShingleBackend]
    )
    load_script = "import pickle, sys; sys.modules['tickloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script], input=pickled, check=True, timeout=120
    )
