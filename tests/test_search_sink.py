"""The search-index sink, against a recording transport (no network)."""

import json
import time

from pyspark.sql import functions as F

from coinflow.plans import jobs
from coinflow.sinks import search_index
from coinflow.streaming import search_service


class Recorder:
    """Keeps each bulk body in a folder; one file per request."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        import os
        import uuid
        folder = self.folder

        def send(body: bytes) -> dict:
            with open(os.path.join(folder, uuid.uuid4().hex), "wb") as fh:
                fh.write(body)
            return {"errors": False}
        return send


def _requests(folder):
    import os
    out = []
    for name in sorted(os.listdir(folder)):
        lines = open(os.path.join(folder, name), encoding="utf-8").read().splitlines()
        out.extend(zip(lines[0::2], lines[1::2]))
    return out


def test_every_action_is_sent_once_with_its_id(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    actions = jobs.index_actions(spark, base)
    first, second = tmp_path / "a", tmp_path / "b"
    first.mkdir()
    second.mkdir()
    search_index.send_actions(actions, Recorder(str(first)), bulk_rows=50)
    sent = _requests(str(first))
    assert len(sent) == actions.count()
    metas = [json.loads(m)["index"] for m, _doc in sent]
    assert {m["_id"] for m in metas} == {r.id for r in actions.select("id").collect()}
    assert all(json.loads(doc) for _m, doc in sent)
    # A replay sends the same ids again, so the service overwrites.
    search_index.send_actions(actions, Recorder(str(second)), bulk_rows=50)
    again = {json.loads(m)["index"]["_id"] for m, _doc in _requests(str(second))}
    assert again == {m["_id"] for m in metas}


def test_params_become_text_and_missing_params_take_the_default(spark):
    # Made-up action rows with integer, missing and null parameters.
    df = spark.createDataFrame([("i", "t", "1", "{}", {1: None, 2: 5})],
                               "index string, type string, id string, document string, "
                               "params map<int,int>")
    p = df.select(search_index.action_params(df, {"x": "y"}).alias("p")).first().p
    assert p == {"1": None, "2": "5"}
    no_params = df.drop("params")
    p = no_params.select(search_index.action_params(no_params, {"x": 1}).alias("p")).first().p
    assert p == {"x": "1"}
    nulls = spark.createDataFrame([("i", None)], "index string, params map<string,string>")
    p = nulls.select(search_index.action_params(nulls, {"x": "y"}).alias("p")).first().p
    assert p == {"x": "y"}


def test_spooled_bulk_requests_read_back_as_the_actions(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    got = jobs.search_index_sink(spark, base, spool_path=str(tmp_path / "bulk"))
    want = jobs.index_actions(spark, base)
    cols = ["index", "type", "id", "document"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0
    assert got.where("size(params) > 0").count() == 0
    lines = spark.read.text(str(tmp_path / "bulk")).count()
    assert lines == 2 * want.count()


def _many_actions(spark, n):
    return spark.range(0, n, 1, 1).selectExpr("'rates' as index", "'rate' as type", "cast(id as string) as id",
                                              "concat('{\"rate\":', id, '}') as document", "map('routing', cast(id % 7 as string)) as params")


def test_reading_back_a_large_file_takes_time_in_proportion_to_its_size(spark, tmp_path):
    sent = _many_actions(spark, 20_000)
    folder = search_index.spool_actions(sent, str(tmp_path / "bulk"))
    begin = time.monotonic()
    got = {tuple(r[:4]) + (r.params["routing"],) for r in search_index.read_spool(spark, folder).collect()}
    assert time.monotonic() - begin < 20
    assert got == {("rates", "rate", str(i), f'{{"rate":{i}}}', str(i % 7)) for i in range(20_000)}


def test_the_last_of_many_delivered_requests_is_found_in_time(spark, tmp_path):
    for delivery, n in ((0, 20_000), (1, 10)):
        search_index.spool_actions(_many_actions(spark, n).withColumn("document", F.lit(f'{{"delivery":{delivery}}}')),
                                   f"{tmp_path}/stream=rates/delivery={delivery}")
    begin = time.monotonic()
    got = {r.id: r.document for r in search_service.last_requests(spark, str(tmp_path)).collect()}
    assert time.monotonic() - begin < 20
    assert got == {str(i): f'{{"delivery":{int(i < 10)}}}' for i in range(20_000)}
