"""Jobs run on workers that can't import this library, and keep columns of any name."""

import os
import subprocess
import sys
import tempfile

from tilefactor.llm.workers import tidy

JOB = """
import sys
library, checkpoints = sys.argv[1:]
sys.path.insert(0, library)
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", checkpoints).getOrCreate())
from tilefactor.llm import contamination, exact_copies, filter_audit, language, language_model, line_dedup, near_duplicates, phrases
spark.sparkContext._python_includes.clear()
text = "some words that make up a text of more than a dozen words in all for this test "
docs = spark.createDataFrame([(k, text * 3 + str(k % 5), "en", k == 1, 1, 2, 3, 4, 5, 6) for k in range(20)],
                             "doc_id long, text string, lang string, held_out boolean, _doc int, _key int, _words int, _hits int, _row int, row int")
def missing(batches):
    import importlib.util
    assert importlib.util.find_spec("tilefactor") is None
    yield from batches
docs.mapInArrow(missing, docs.schema).count()
assert contamination.find_contamination(docs, docs.selectExpr("doc_id as item_id", "text")).where("contaminated and _words = 3").count() == 20
assert language_model.score_texts(docs).count() == 20
assert line_dedup.drop_shared_lines(docs).where("_doc = 1 and _key = 2").count() == 20
assert near_duplicates.drop_near_duplicates(docs).where("_row = 5 and row = 6").count() == 1
assert language.identify_languages(docs, language.learn_languages(docs)).count() == 20
assert exact_copies.mark_copies(docs).where("kept").count() == 5
assert phrases.count_phrases(docs, least=20).count() > 20
assert filter_audit.audit_filters(docs.withColumnRenamed("lang", "part"), docs.selectExpr("doc_id", "1 as quality", "0 as toxic")).count() == 600
print("all ran")
"""


def test_workers_without_the_library():
    root = os.path.abspath(os.path.join(os.path.dirname(__file__), "..", ".."))
    away = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{away}/job.py", "w") as fh:
        fh.write(JOB)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "job.py", root, away], cwd=away, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-4000:]


def resident():
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_a_task_returns_its_memory():
    held = []

    def greedy(batches):
        parts = [bytes(40_000) for _ in range(5000)]
        held.append(parts[-1])  # what lies below it is free, but not returned by itself
        yield from batches

    before = resident()
    assert list(tidy(greedy)(iter([1, 2]))) == [1, 2]
    assert resident() < before + 100_000_000
