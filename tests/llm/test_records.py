"""Chats, web archives, vectors and the pipeline on small made-up rows."""

import io
import zipfile

import numpy as np
import pytest

import corpus_pipeline
from loanrisk.llm import chat, web_archive
from loanrisk.llm.neighbours import nearest
from loanrisk.llm.zip_files import data_offset, read_directory


def test_chats_read_back_as_they_were(spark, monkeypatch):
    # made-up turns, some of which spell control strings
    turns = [(1, 1, "assistant", "é<|end|>\\ 漢字😀 "), (1, 0, "user", "a<|turn|>b\\"), (1, 2, "assistant", None),
             (2, 0, None, "x" * 50), (None, 0, "assistant", "lone"), (1, 3, "assistant", " \n<|<")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(rows)).collect()}
    from hashlib import sha256
    learned = "é<|end|>\\ 漢字😀 " + " \n<|<"
    assert (got[1].n_turns, got[1].loss_chars) == (4, len(learned))
    assert got[1].loss_sha256 == sha256(learned.encode()).hexdigest()
    assert got[2].loss_chars == 0 and got[None].loss_chars == 4
    assert chat.format_chats(rows.limit(0)).count() == 0


def test_long_chats_go_on_in_parts(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(chat, "PART_CHARS", 10)
    batch = pa.record_batch({"c": [1] * 5 + [2], "r": ["user"] * 6, "t": ["abcdef"] * 6})
    parts = [(conv, part, len(turns)) for ready in chat._parts([batch]) for conv, part, turns in ready]
    assert parts == [(1, 0, 2), (1, 1, 2), (1, 2, 1), (2, 0, 1)]


@pytest.mark.parametrize("comment", [b"", b"PK\x05\x06 a comment that looks like a directory's end"])
def test_zip_directories(comment, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)  # the third member needs a ZIP64 directory
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for name in ("a", "é", "c"):
            with package.open(name, "w", force_zip64=True) as member:
                member.write(name.encode() * 9)
        package.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
        package.comment = comment
    members = read_directory(out)
    assert [m.name for m in members] == ["a", "é", "c", "packed"]
    at = data_offset(out, members[1])
    assert out.getvalue()[at:at + members[1].size] == "é".encode() * 9
    with pytest.raises(ValueError):
        data_offset(out, members[3])
    with pytest.raises(ValueError):
        read_directory(io.BytesIO(b"PK"))


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://a", "<p>é</p>"), (1, "http://b", "<p>é</p>"), (2, None, None), (4, "u\r\nX: y", ""), (5, "v", "\r\n\r\n" * 9)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    packages = web_archive.write_archives(rows, f"file://{tmp_path}")
    found = {r.page_id: r for r in web_archive.read_archives(packages, f"file://{tmp_path}").collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("response", None), 3: ("revisit", 1), 2: ("response", None), 4: ("revisit", 2), 5: ("response", None)}
    assert all(r.payload_digest == web_archive.digest((h or "").encode()) for i, _, h in pages for r in [found[i]])
    assert bytes(found[5].payload) == b"\r\n\r\n" * 9 and found[3].payload is None


def test_neighbours_against_all_distances(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[300:340] = vectors[7]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(1000, None), (1001, []), (1002, [0.0] * 8), (1003, [1.0] * 7 + [None]), (1004, [1.0] * 7 + [float("nan")])]
    df = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = {}
    for r in nearest(df, df.where("vec_id % 50 = 0 or vec_id = 7"), k=5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query in [*range(0, 600, 50), 7]:
        far = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(600), far)) if i != query][:5]
        hits += len(set(want) & {i for i, _ in got[query].values()})
        assert all(score == pytest.approx(far[i]) for i, score in got[query].values())
    assert hits >= 0.9 * 13 * 5 and len(got) == 13
    assert [got[7][k][0] for k in range(1, 6)] == [300, 301, 302, 303, 304]


def test_pipeline_stages_take_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, f"{data_root}/odd")
        assert kept.columns == docs.columns and [t for _, t in kept.dtypes] == [t for _, t in docs.dtypes]
        assert 0.8 * before < kept.count() <= before, name
