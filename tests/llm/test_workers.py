"""Python workers that cannot import the library run its operators all the
same: code travels with the task, and shared values are plain arrays."""

from __future__ import annotations

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
# Only this process can import the library, not the workers it starts.
sys.path.insert(0, sys.argv[1])
from storyhook.llm import centroid_clusters, language_id, parity_join, quality_model, repeated_passages, sentence_pieces

def importable(batches):
    import importlib.util
    import pyarrow
    for batch in batches:
        yield pyarrow.RecordBatch.from_pydict({"found": [importlib.util.find_spec("storyhook") is not None]})

docs = spark.createDataFrame([(i, f"word {i % 3} of text " * 9, "en", 1.0 * i) for i in range(20)], "doc_id long, text string, lang string, good double")
assert not docs.mapInArrow(importable, "found boolean").first()[0]
assert quality_model.score(docs, quality_model.train(docs, docs.selectExpr("doc_id", "doc_id % 2 good"))).count() == 20
assert language_id.identify(docs, language_id.train(docs)).where("lang_pred = 'en'").count() == 20
assert parity_join.similar_groups(docs).where("component_id = doc_id").count() == 3
assert repeated_passages.remove_repeats(docs).where("size(removed) > 0").count() == 17
vectors = docs.selectExpr("doc_id vec_id", "array(good, 1d) embedding")
assert centroid_clusters.cluster(vectors, 2, 3, 1)[0].count() == 20
if os.environ.get("TOKENIZER_DIR"):
    pieces = sentence_pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert sentence_pieces.decode(sentence_pieces.encode(docs, pieces), pieces).where("decoded = text").count() == 20
print("all ran")
"""


def test_operators_without_the_package_on_workers(tmp_path):
    clean = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, ROOT], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
