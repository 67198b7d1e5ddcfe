"""Archives of other origin, and pipeline stages on documents with any column names."""

from __future__ import annotations

import gzip
import hashlib
import os

from kelpline.llm import warc
from kelpline.llm.quality import score
from kelpline.llm.store import Grouped, Scratch, grouped, stored


def raw_record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": str(len(block))}).items())
    return gzip.compress(b"WARC/1.0\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")


def test_ordinary_archives_are_read(spark, scratch_dir):
    # A made-up archive as crawlers write it: no block digests, other record types, lower-case names.
    page = b"<p>hello</p>"
    records = [
        ({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:ffffffff-0000-4000-8000-000000000001>", "Content-Type": "application/warc-fields"}, b"software: none\r\n"),
        ({"WARC-Type": "request", "WARC-Record-ID": "<r>", "WARC-Target-URI": "http://a.example/", "Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n"),
        ({"warc-type": "response", "warc-record-id": "<p>", "warc-target-uri": "http://a.example/", "content-type": "application/http; msgtype=response",
          "warc-payload-digest": "sha1:" + hashlib.sha1(page).hexdigest()}, b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + page),
        ({"WARC-Type": "revisit", "WARC-Record-ID": "<v>", "WARC-Refers-To": "<p>", "Content-Type": "application/http; msgtype=response"}, b"HTTP/1.1 304 Not Modified\r\n\r\n"),
        ({"WARC-Type": "metadata", "WARC-Record-ID": "<m>"}, b""),
    ]
    with open(f"{scratch_dir}/crawl.warc.gz", "wb") as out:
        out.writelines(raw_record(*r) for r in records)
    got = [(r.record_type, r.target_uri, r.refers_to, r.payload_bytes, bytes(r.payload)) for r in warc.read_archives(spark, f"{scratch_dir}/crawl.warc.gz").collect()]
    assert got == [("warcinfo", None, None, 16, b"software: none\r\n"), ("request", "http://a.example/", None, 0, b""), ("response", "http://a.example/", None, 12, page),
                   ("revisit", None, "<p>", None, b""), ("metadata", None, None, 0, b"")]


def test_stages_keep_columns_of_any_name(spark, odd_dir):
    import corpus_pipeline

    texts = [" ".join(f"w{(i * 7 + k) % 90}" for k in range(60)) + ("\nshared line" if i < 12 else "") for i in range(30)]
    names = ["k1", "k2", "h1", "h2", "n_lines", "n_dropped", "row", "document", "id", "block", "key", "a.b"]
    rows = [(i, "en", t, len(t), *[f"{n}{i}" for n in names]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "lang", "text", "n_chars", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns
        got = out.collect()
        assert got and all(tuple(r)[4:] == rows[r.doc_id][4:] for r in got)
        assert all(r.n_chars == len(r.text) for r in got)


def test_intermediate_tables_go_once_nothing_reads_them(spark):
    scratch, rows = Scratch(), spark.range(100)
    with scratch:
        held = grouped(rows, "id", "held")
        middle = stored(held.where("id > 9"), "middle")
    result = stored(middle, "result")
    paths = [path for path, _ in scratch.tables]
    scratch.remove(spark, read_by=middle)
    assert middle.count() == 90 and len(paths) == 2
    scratch.remove(spark, read_by=result)
    assert not scratch.tables and result.count() == 90
    assert not any(os.path.exists(path.removeprefix("file:")) for path in paths)


def test_rows_grouped_in_steps_stay_where_they_are(spark):
    numbers = Grouped(spark, "id", "numbers")
    first = numbers.add(spark.range(100).selectExpr("id % 10 AS id", "id AS n"))
    both = numbers.add(first.selectExpr("id", "n + 100 AS n"))
    sums = both.groupBy("id").sum("n")
    assert "Exchange" not in sums._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in sums.collect()} == {(k, 2 * sum(range(k, 100, 10)) + 1000) for k in range(10)}


def test_texts_are_judged_without_moving_the_model(spark):
    documents = spark.createDataFrame([(k, f"word{k % 3} and others follow") for k in range(30)], "doc_id long, text string")
    scored = score(documents)
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()
    assert scored.count() == 30
