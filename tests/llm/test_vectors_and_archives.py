"""Vector operators against brute force, and an ARC to WARC round trip, on made-up rows."""

import base64
import gzip
import hashlib

import numpy as np
from pyspark.sql import functions as F

from commentpulse.llm import vectors, web_archives


def made_up(spark):
    r = np.random.default_rng(1)
    centres = r.normal(size=(40, 16))
    rows = [(i, [float(v) for v in centres[i % 40] + r.normal(size=16) * 0.08], i % 40 % 3) for i in range(200)]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], 0), (204, rows[0][1], None)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), rows


def test_vector_links_and_neighbours(spark):
    table, rows = made_up(spark)
    fit = [(i, np.array(v, np.float32).astype(float), label) for i, v, label in rows if i < 200 or i > 202]
    found = {r.vec_id: r.n_links for r in vectors.vector_groups(table).collect()}
    expected = {i: sum(j != i and m is not None and m == k and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93 for j, w, m in fit) for i, v, k in fit}
    assert found == expected | {200: 0, 201: 0, 202: 0}
    near = vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    for q, v, _ in (f for f in fit if f[0] % 50 == 0):
        best = sorted((float(np.sqrt(((v - w) ** 2).sum())), j) for j, w, _ in fit if j != q)[:10]
        assert [r.vec_id for r in sorted(near, key=lambda r: r["rank"]) if r.query_id == q] == [j for _, j in best]


def test_archives_round_trip(spark):
    bodies = [b"one\n\r\n\r\nWARC/1.0", b"", b"one\n\r\n\r\nWARC/1.0", b"\xff\x00 latin", b""]
    about = b"1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    archive = b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain %d\n%s\n" % (len(about), about)
    for i, body in enumerate(bodies):
        archive += b"http://example.com/%d 0.0.0.0 2001010100000%d text/html %d\n%s\n" % (i, i, len(body), body)
    rows = web_archives.convert_archives(spark.createDataFrame([(archive,), (None,)], "content binary")).orderBy("url").collect()
    assert [r.payload_bytes for r in rows] == [len(b) for b in bodies]
    assert [r.payload_digest for r in rows] == [base64.b32encode(hashlib.sha1(b).digest()).decode() for b in bodies]
    assert [r.record_type for r in rows] == ["response", "response", "revisit", "response", "revisit"]
    assert [r.refers_to_date and r.refers_to_date.second for r in rows] == [None, None, 0, None, 1]


def test_a_version_2_archive_and_a_damaged_payload(spark, tmp_path):
    about = b"2 0 made-up\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"
    archive = b"filedesc://a.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 a.arc %d\n%s\n" % (len(about), about)
    archive += b"http://example.com/ 0.0.0.0 20010101000007 text/html 200 - - 0 a.arc 5\nhello\n"
    table = spark.createDataFrame([(archive,)], "content binary")
    row = web_archives.convert_archives(table).first()
    assert (row.url, row.date.second, row.payload_bytes) == ("http://example.com/", 7, 5)
    web_archives.write_warc(table, str(tmp_path / "warc"))
    part = next((tmp_path / "warc").glob("part-*"))
    part.write_bytes(gzip.compress(gzip.decompress(part.read_bytes()).replace(b"hello", b"hallo")))  # damage made up for the test
    (tmp_path / "warc" / f".{part.name}.crc").unlink(missing_ok=True)
    assert web_archives.read_warc(spark, str(tmp_path / "warc")).first().payload_digest != row.payload_digest


def test_a_forest_search_finds_nine_tenths_of_the_nearest(spark):
    r = np.random.default_rng(4)
    x = r.normal(size=(4000, 12)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>").repartition(4)
    near = vectors.nearest_vectors(table, F.col("vec_id") % 100 == 0, leaf=64).collect()  # 5 levels a tree
    hits, exact = 0, x.astype(np.float64)
    for q in range(0, 4000, 100):
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        own = sorted((n for n in near if n.query_id == q), key=lambda n: n["rank"])
        assert [n.score for n in own] == sorted(far[n.vec_id] for n in own) and len(own) == 10
        hits += len(set(np.argsort(far)[:10]) & {n.vec_id for n in own})
    assert 0.9 * 400 <= hits
