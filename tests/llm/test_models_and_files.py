"""Quality net, page text, archives and packing on inputs made up for the test."""

import gzip
import hashlib
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm import main_text as pages
from tickframe.llm.archives import arc_records, convert_arc_files, read_warc_files
from tickframe.llm.packing import best_fit, pack_documents
from tickframe.llm.quality_net import SLAB, fit, scores, train_quality_model, with_quality
from tickframe.llm.queries import tokenizer_path


def made_up_texts(n, seed):
    pick = random.Random(seed)
    words = lambda: ["".join(pick.choices("aeiounrst", k=pick.randint(2, 8))) for _ in range(pick.randint(20, 120))]
    good = [(" ".join(words()) + ".", 1) for _ in range(n)]
    return good + [("!! ".join(words()).upper(), 0) for _ in range(n)]


def test_quality_on_held_out_texts(spark):
    train, test = made_up_texts(150, 1), made_up_texts(50, 2)
    model = fit([t.encode() for t, _ in train], np.array([y for _, y in train]))
    got = scores(model, [t.encode() for t, _ in test])
    assert np.mean((got >= 0.5) == np.array([y for _, y in test])) > 0.95
    # A score does not depend on the other texts of a batch, and the end of a very long text counts.
    assert np.allclose(got[3], scores(model, [test[3][0].encode()])[0])
    clean, junk = test[0][0].encode() + b" ", test[-1][0].encode()
    long = clean * (SLAB // len(clean) + 2)
    assert scores(model, [long + junk * 3])[0] < scores(model, [long])[0]
    frame = with_quality(spark.createDataFrame([(1, None, 5.0), (2, "", 5.0)], "doc_id long, text string, quality_score double"), model)
    assert all(0 <= r["quality_score"] <= 1 for r in frame.collect())


def test_quality_without_labels_still_scores(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = train_quality_model(spark.createDataFrame([(1, "a")], "doc_id long, text string"), none)
    assert 0 <= scores(model, [b"a"])[0] <= 1


def test_page_text_without_its_surroundings():
    page = "<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>Some  long\ntext here.<br><p>More of it.</article><footer>&copy; us</footer>"
    labelled = []
    for i in range(40):
        blocks = pages.page_blocks(page.replace("long", "long " * (i % 5)))
        labelled.append(([f for _, f in blocks], [0, 1, 1, 1, 0]))
    model = pages.train(labelled)
    assert pages.main_text(model, page) == "A & B\n\nSome long text here.\n\nMore of it."
    assert pages.main_text(model, "") == ""
    broken = '<p <a "' * 2000 + "<!-- open"
    assert isinstance(pages.main_text(model, broken), str)


def test_self_closed_icon_hides_nothing():
    texts = lambda page: [text for text, _ in pages.page_blocks(page)]
    assert texts("<header><svg class='a/b' width=\"1\" /> Site</header><p>The article.</p>") == ["Site", "The article."]
    assert texts("<p>One <SVG/>line<svg><title>x</title></svg> here.</p><p>Next.</p>") == ["One line here.", "Next."]


def test_arc_versions_to_warc_and_back(spark, scratch):
    same, other = b"<p>\r\n\r\nsame \xff</p>", b""
    http = b"HTTP/1.1 200 OK\r\nX: 1\r\n\r\n"

    def arc(version, records):
        head = {b"1": b"URL IP-address Archive-date Content-type Archive-length", b"2": b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
        info = version + b" 0 Test\n" + head + b"\n"
        out = b"filedesc://a.arc 0.0.0.0 20200101000000 text/plain %d\n%s\n" % (len(info), info)
        for url, date, payload in records:
            body = http + payload
            middle = b"" if version == b"1" else b"200 - - 0 a.arc "
            out += b"%s 192.0.2.1 %s text/html %s%d\n%s\n" % (url, date, middle, len(body), body)
        return out

    os.makedirs(scratch + "/arc")
    with open(scratch + "/arc/a.arc", "wb") as f:
        f.write(arc(b"1", [(b"http://a/", b"20200101000001", same), (b"http://b/x y", b"20200101000002", other)]))
    with gzip.open(scratch + "/arc/b.arc.gz", "wb") as f:
        f.write(arc(b"2", [(b"http://c/", b"20200101000003", same)]))
    assert [r[1]["url"] for r in arc_records(open(scratch + "/arc/a.arc", "rb").read())] == ["http://a/", "http://b/x y"]
    convert_arc_files(spark, scratch + "/arc", scratch + "/warc")
    rows = {r["uri"]: r for r in read_warc_files(spark, scratch + "/warc").collect()}
    assert [rows[u]["record_type"] for u in ("http://a/", "http://b/x y", "http://c/")] == ["revisit", "response", "response"]
    assert rows["http://a/"]["refers_to"] == rows["http://c/"]["record_id"]
    assert (bytes(rows["http://c/"]["payload"]), bytes(rows["http://b/x y"]["payload"])) == (same, other)
    assert rows["http://c/"]["date"] == "2020-01-01T00:00:03Z"


def test_best_fit_takes_the_tightest_window():
    places, offsets, windows = best_fit([6, 5, 4, 3, 2, 10], 10)
    assert windows == 3 and places[5] not in places[:5]
    assert places[0] == places[2] and places[1] == places[3] == places[4]
    assert sorted(offsets[i] for i in (1, 3, 4)) == [0, 5, 8]


def test_packing_is_an_exact_round_trip(spark):
    texts = ["", None, "Hello world", "<|endoftext|> é 漢字 \n\n  x", "many words " * 3000] + [f"text {i} " * (i % 40) for i in range(80)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = pack_documents(frame, tokenizer_path()).collect()
    encoder = Tokenizer.from_file(tokenizer_path())
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert own[0]["doc_tokens"] == len(ids) and all(r["length"] == len(r["ids"]) // 4 for r in own)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 1024
    assert hashlib.sha1(str(sorted(map(str, rows))).encode()).digest() == hashlib.sha1(str(sorted(map(str, pack_documents(frame, tokenizer_path()).collect()))).encode()).digest()
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path()).count() == 0


def test_long_white_space_is_packed(spark):
    text = "a" + " " * 1_000_000 + "b\n" + "\n" * 300_000
    tokenizer = Tokenizer.from_file(tokenizer_path())
    df = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string").withColumn("start", F.lit("clash"))
    pieces = pack_documents(df, tokenizer_path()).collect()
    assert {r.doc_tokens for r in pieces} == {len(tokenizer.encode(text, add_special_tokens=False).ids) + 1, 1}
    assert sum(r.length for r in pieces if r.doc_id == 1) == 2 * max(r.doc_tokens for r in pieces)


@pytest.mark.parametrize("opened", ["<p ", '<p x="', '<p "', "<svg ", "</", "<!", "<div>word "])
def test_long_pages_of_unclosed_tags(opened):
    begun = time.monotonic()
    pages.page_blocks("<p>Text</p>" + opened * (1_000_000 // len(opened)))
    assert time.monotonic() - begun < 10


def test_newest_capture_by_number_and_damaged_lines(spark, tmp_path):
    """Invented captures with 64-bit numbers, bytes outside UTF-8 in a header, and a damaged header line."""
    version = b"1 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    content = b"filedesc://x.arc 0.0.0.0 20000101000000 text/plain %d\n%s\n" % (len(version), version)
    for number in (2**62, 2**62 + 5, -7):
        body = b"HTTP/1.1 200 OK\r\nX-Name: caf\xe9\r\nX-Number: %d\r\n\r\nsame" % number
        content += b"http://a/%d 192.0.2.1 20000101000000 text/html %d\n%s\nhttp://broken 192.0.2.1 text/html none\n" % (number, len(body), body)
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "x.arc").write_bytes(content)
    convert_arc_files(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), newest_by="X-Number")
    found = {r.uri: r for r in read_warc_files(spark, str(tmp_path / "warc")).collect()}
    assert len(found) == 3
    kept = found[f"http://a/{2**62 + 5}"]
    assert (kept.record_type, kept.payload, kept.payload_bytes) == ("response", b"same", 4)
    assert {r.refers_to for r in found.values()} == {None, kept.record_id}
    assert all("X-Name: caf\xe9\r\n" in r.http for r in found.values())
