import os
import subprocess
import sys

import shelfwise

JOBS = ("token_id_files", "document_token_counts", "document_scores", "document_toxicity", "near_duplicate_embeddings",
        "document_segmentations", "aligned_tokenizers", "page_main_texts", "conversation_prefixes")

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from shelfwise.llm import queries
from shelfwise.session import build_session

spark = build_session("local[2]", 2)

def importable(batches):
    import importlib.util
    for batch in batches:
        yield batch.assign(id=int(importlib.util.find_spec("shelfwise") is not None))

assert spark.range(1).mapInPandas(importable, "id long").first().id == 0
for name in sys.argv[3:]:
    print(name, getattr(queries, name)(spark, sys.argv[2]).count(), flush=True)
"""


def test_executors_need_not_have_the_package(tmp_path):
    """Workers start in another folder, and only the driver's own path holds the package."""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    root = os.path.dirname(os.path.dirname(os.path.abspath(shelfwise.__file__)))
    done = subprocess.run([sys.executable, "-c", SCRIPT, root, f"{os.environ['TEST_DATA_DIR']}/sf0.001", *JOBS],
                          cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900)
    assert done.returncode == 0, done.stderr[-3000:]
    counts = dict(line.split() for line in done.stdout.splitlines() if line.startswith(JOBS))
    assert set(counts) == set(JOBS) and all(int(n) > 0 for n in counts.values())
