import random
import re

import corpus_pipeline

from .corpus import SCHEMA, prose


def table(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, 2, None) for i, t in enumerate(texts)], SCHEMA)


def test_only_words_that_align_are_cut(spark):
    rng = random.Random(12)
    form, short = [prose(rng, 40) for _ in range(2)], [prose(rng, n) for n in range(40, 51)]
    own = [prose(rng, 20) for _ in range(2)]
    texts = [f"{form[0]} {o} {form[1]}" for o in own]
    texts += [f"{prose(rng, 30)} {s} {prose(rng, 30)}" for s in short for _ in range(2)]
    got = {r.doc_id: r.text.split() for r in corpus_pipeline.cut_repeated_passages(spark, table(spark, texts), "").collect()}
    assert got == {i: own[1].split() if i == 1 else t.split() for i, t in enumerate(texts)}


def test_repeated_rows_and_copies_without_an_id_stay_once(spark):
    rng = random.Random(15)
    a, b, c = (prose(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, None, 1, 2, None) for i, t in rows], SCHEMA)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(got) == 4 and set(got) == set(rows)


def test_benchmark_text_is_cut_from_the_row_that_has_it(spark, tmp_path):
    rng = random.Random(16)
    item, clean = prose(rng, 12), prose(rng, 20)
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"own {item} words"), (1, clean), (None, f"{item} left"), (2, item), (3, None)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, n_chars int, cut string")
    got = corpus_pipeline.cut_benchmark_text(spark, docs, str(tmp_path)).collect()
    want = {(1, "own  words"), (1, clean), (None, " left"), (3, None)}
    assert {(r.doc_id, r.text) for r in got} == want and len(got) == 4 and got[0].cut == "x"


def test_a_task_cuts_its_texts_in_one_python_step(spark, tmp_path, capsys):
    rng = random.Random(19)
    spark.createDataFrame([("a", prose(rng, 12))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [prose(rng, 60)] * 2)
    for stage in (corpus_pipeline.cut_repeated_passages, corpus_pipeline.cut_benchmark_text):
        stage(spark, docs, str(tmp_path)).explain()
        assert len(re.findall("ArrowEvalPython|MapInArrow", capsys.readouterr().out)) == 1
