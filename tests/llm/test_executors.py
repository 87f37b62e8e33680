"""Learned models on executors that cannot import this library."""

import os
import subprocess
import sys

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from cardledger.llm import language, maxent
from cardledger.llm.texts import prepare
from cardledger.session import local_session

spark = local_session(cores=2, shuffle_partitions=2)
prepare(spark)
# Made-up texts in two invented languages.
rows = [(i, ("kala mira " if i % 2 else "stok brun ") * 20, "ab"[i % 2]) for i in range(20)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")

def importable(batches):
    for batch in batches:
        try:
            import cardledger
            yield batch
        except ModuleNotFoundError:
            pass

assert docs.mapInArrow(importable, docs.schema).count() == 0
guessed = language.identify_languages(docs, language.learn_languages(docs)).where("lang = lang_pred").count()
model, counts = maxent.train(docs.selectExpr("CAST(text AS binary) AS data"))
print("ok", guessed, maxent.score_texts(docs, model, counts).where("score < 0").count())
"""


def test_models_need_no_package_on_the_executors(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(root=root)], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.stdout.split() == ["ok", "20", "20"], done.stderr[-3000:]
