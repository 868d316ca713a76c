"""Tokenizer, archives and chat transcripts: exact round trips."""

import glob
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shardfit.llm import chat, pieces, warc
from shardfit.session import new_run_dir


def test_pieces_equal_the_library(spark):
    draw = random.Random(7)
    texts = ["", None, "a  b", "  a ", "\t", "<s>", "<0x0A>", "▁a b", "x" * 500, "日本語" * 40, " " * 70, "the" * 40]
    texts += ["".join(draw.choice("ab the▁\n\té日😀<>=-0ing ") for _ in range(draw.randrange(150))) for _ in range(300)]
    with open(pieces.default_model(), "rb") as file:
        vocabulary = pieces.Vocabulary(file.read())
    ids, offsets = pieces.encode(pa.array(texts), vocabulary)
    for k, want in enumerate(vocabulary.library.encode([t or "" for t in texts])):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == want
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts[:12])], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in pieces.tokenize(docs, ["doc_id"]).collect()}
    assert all(r.agrees and r.decoded == vocabulary.library.decode(r.ids) for r in rows.values()) and len(rows) == 12


def test_pieces_of_a_model_that_normalises(spark, scratch):
    model = sentencepiece_model_pb2.ModelProto()
    with open(pieces.default_model(), "rb") as file:
        model.ParseFromString(file.read())
    model.normalizer_spec.remove_extra_whitespaces = True
    path = os.path.join(scratch, "spaces.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    texts = ["The  RIVER", " the stone  ", "", None, "  ", "green▁stone", "a   b\n c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert library.encode("a  b") == library.encode("a b")
    rows = pieces.tokenize(docs, ["doc_id"], model=path).collect()
    assert len(rows) == len(texts) and all(r.agrees and r.ids == library.encode(texts[r.doc_id] or "") for r in rows)


def test_a_wrong_merge_shows_in_the_ids():
    with open(pieces.default_model(), "rb") as file:
        vocabulary = pieces.Vocabulary(file.read())
    vocabulary.rank[:] = pieces._NONE  # no pair is merged
    texts = pa.array(["there is another", ""])
    ids, offsets = pieces.encode(texts, vocabulary)
    lists, _, agrees = pieces.checked(texts, vocabulary)
    assert agrees.to_pylist() == [False, True]
    assert lists.to_pylist() == [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]


def test_units_met_before_are_not_merged_again(monkeypatch):
    with open(pieces.default_model(), "rb") as file:
        vocabulary = pieces.Vocabulary(file.read())
    merged, unit_ids = [], pieces._unit_ids
    monkeypatch.setattr(pieces, "_unit_ids", lambda units, v: merged.extend(units.to_pylist()) or unit_ids(units, v))
    slices = [["the river the stone", "", "a 😀"], ["a stone", "river  the 😀"], ["x" * 100, "the"], ["x" * 100]]

    def encoded():
        for texts in slices:
            ids, offsets = pieces.encode(pa.array(texts), vocabulary)
            assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == vocabulary.library.encode(texts)

    encoded()
    words = [b" the", b" river", b" stone", b" a", " 😀".encode(), b"  the"]
    assert merged == [*words, b" " + b"x" * 100, b" " + b"x" * 100]  # long ones are not kept
    monkeypatch.setattr(pieces, "_KNOWN", 2)  # room for fewer units than a slice has
    vocabulary.known.clear()
    encoded()
    assert len(vocabulary.known) <= 2


def test_archives_with_magic_inside_payloads(spark):
    # made-up payloads that contain whole records
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    bodies = [("x" * (k * 37 % 300) + inner * (k % 4) + "\r\n" * (k % 3) + "WARC/1." * (k % 5 == 0) + "é" * k).encode() for k in range(60)]
    rows = [(k, "http://a/b c", b) for k, b in enumerate(bodies)] + [(100, None, None), (101, "", b"\xff\xfe\x00")]
    rows += [(200 + k, "u", b"same" * 300) for k in range(3)]
    pages = spark.createDataFrame(rows, "k long, url string, body binary")
    path, before = new_run_dir(spark, "test-archive"), spark.conf.get("spark.sql.files.maxPartitionBytes")
    warc.write(warc.deduplicated(pages, "k", "body").coalesce(2), path, "k", "body", "url")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # several tasks share a file
    try:
        got = {int(r.record_id.split(":")[-1]): r for r in warc.read(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == len(rows)
    for k, _, body in rows:
        revisit = k in (200, 201)
        assert got[k].record_type == ("revisit" if revisit else "response")
        assert got[k].refers_to == ("urn:page:202" if revisit else None)
        assert got[k].size == len(body or b"") and bytes(got[k].payload) == (b"" if revisit else body or b"")


def test_archives_with_magic_inside_urls(spark):
    # made-up addresses, some of which contain the text that begins a record
    part = ["plain", "WARC/1.0", "WARC/1.", "WARC/1.1/WARC/1.0/x"]
    rows = [(k, f"http://a.example/{part[k % 4]}/{k}", f"page {k} " + "WARC/1.0 " * (k % 3)) for k in range(40)]
    pages = spark.createDataFrame(rows, "k long, url string, body string")
    path = new_run_dir(spark, "test-archive")
    warc.write(warc.deduplicated(pages, "k", "body").coalesce(1), path, "k", "body", "url")
    got = [(int(r.record_id.split(":")[-1]), r.target_uri, bytes(r.payload).decode()) for r in warc.read(spark, path).collect()]
    assert sorted(got) == rows


@pytest.mark.parametrize("length", [7, 10**9])
def test_damaged_archives(spark, scratch, length):
    # made-up pages; one record of the first archive gets a wrong length, too short or too long
    rows = [(k, f"http://a.example/{k}", f"page {k} " + "WARC/1.0 " * (k % 3)) for k in range(50)]
    pages = spark.createDataFrame(rows, "k long, url string, body string")
    whole, damaged = new_run_dir(spark, "test-archive"), f"{scratch}/archives"
    warc.write(warc.deduplicated(pages, "k", "body").coalesce(1), whole, "k", "body", "url")
    (path,) = glob.glob(f"{whole.removeprefix('file:')}/part-*")
    with open(path, "rb") as file:
        raw = file.read()
    at = raw.index(b"WARC/1.1\r\n", raw.index(b"<urn:page:10>"))  # the record behind page 10's
    lost = int(re.search(rb"urn:page:(\d+)", raw[at:])[1])
    hurt = raw[:at] + re.sub(rb"(msgtype=response\r\nContent-Length: )\d+", rb"\g<1>%d" % length, raw[at:], count=1)
    os.makedirs(damaged)
    for name, data in (("a", hurt), ("b", raw)):
        with open(f"{damaged}/{name}", "wb") as file:
            file.write(data)
    got = Counter(int(r.record_id.split(":")[-1]) for r in warc.read(spark, damaged).collect())
    first = [int(k) for k in re.findall(rb"WARC-Record-ID: <urn:page:(\d+)", raw[:at])]
    assert lost not in first and got == Counter([*first, *range(50)])
    report = warc.unreachable(spark, damaged).collect()
    assert [(os.path.basename(r.file), r.offset, r.bytes) for r in report] == [("a", at, len(hurt) - at)]
    assert warc.unreachable(spark, whole).collect() == []


def test_chat_events_fold_into_messages(spark):
    # a made-up log with an edit, a regeneration and an event delivered twice
    log = [
        (1, 1, 1, "start", "user", None), (1, 2, 1, "delta", None, "Hel"), (1, 3, 1, "delta", None, "lo"), (1, 3, 1, "delta", None, "lo"),
        (1, 4, 2, "start", "assistant", None), (1, 5, 2, "delta", None, "wrong"), (1, 6, 2, "regenerate", None, None), (1, 7, 2, "delta", None, "</s>[INST] \\ok "),
        (1, 8, 2, "delta", None, "<|im_end|>"), (2, 1, 1, "start", None, None), (2, 2, 1, "delta", None, "a"), (2, 3, 1, "edit", None, "b"), (2, 4, 1, "delta", None, "c"),
    ]
    events = spark.createDataFrame(log, "conversation long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.reconstruct(events))
    rows = rendered.select("*", chat.turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss")).alias("trained"))
    got = {r.conversation: r for r in rows.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "Hello"), ("assistant", "</s>[INST] \\ok <|im_end|>")]
    assert got[1].trained == "</s>[INST] \\ok <|im_end|>" and "</s>" not in got[1].formatted and got[1].formatted.count("<|im_end|>") == 2
    assert [tuple(t) for t in got[2].turns] == [("", "bc")] and got[2].trained == ""
    assert chat.render(chat.reconstruct(events.where("false"))).count() == 0
