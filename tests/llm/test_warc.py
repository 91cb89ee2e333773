"""Archives that can be read back, and damage found exactly where it was done."""

from __future__ import annotations

import gzip
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tagtrail.llm.warc import damaged_records, read_warc, split_records, stored_records, write_warc

SCHEMA = "page_id long, url string, html string, archive string"


def pages(spark, n=600):
    rows = [(i, f"http://a/{i}", f"<p>{i}</p>\r\n\r\nWARC/1.0\r\n" * (i % 90), "x") for i in range(n)]
    rows += [(n, None, None, None), (n + 1, "a\r\nb", "é漢", None), (n + 2, "", "y" * 300_000, None), (None, "", "", None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, F.coalesce("page_id", F.lit(0)))


def test_archives_hold_every_page(spark, tmp_path):
    table = pages(spark)
    write_warc(table, f"{tmp_path}/a")
    got = {}
    for r in read_warc(spark, f"{tmp_path}/a").collect():
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        got[head.split(b"urn:page:")[1].split(b">")[0].decode()] = body[:-4].decode()
    assert got == {"" if r.page_id is None else str(r.page_id): r.html or "" for r in table.collect()}


def test_damage_is_located(spark, tmp_path):
    # Made-up damage: one letter changed in some pages, the last page of an archive lost.
    table = pages(spark)
    write_warc(table, f"{tmp_path}/a")
    broken = table.withColumn("html", F.when(F.col("page_id").isin(5, 77, 302), F.regexp_replace("html", "^<p>", "<q>")).otherwise(F.col("html")))
    write_warc(broken, f"{tmp_path}/b")
    one, two = read_warc(spark, f"{tmp_path}/a"), read_warc(spark, f"{tmp_path}/b")
    assert damaged_records(one, one).count() == 0
    assert sorted((r.page_id, r.state) for r in damaged_records(one, two).collect()) == [(5, "changed"), (77, "changed"), (302, "changed")]
    last = two.groupBy("archive").agg(F.max("offset").alias("offset")).orderBy("archive").limit(1)
    cut = two.join(last, ["archive", "offset"], "left_anti")
    got = damaged_records(one, cut).collect()
    assert sorted(r.state for r in got) == ["changed"] * 3 + ["missing"]
    nothing = one.limit(0)
    assert damaged_records(nothing, nothing).count() == 0
    assert damaged_records(one, nothing).count() == one.count()


def test_unreadable_heads():
    assert list(split_records(b"")) == []
    assert list(split_records(b"garbage")) == [(0, b"garbage")]
    good = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    assert list(split_records(good + b"WARC/1.0\r\nContent-Length: x\r\n\r\nab")) == [(0, good), (len(good), b"WARC/1.0\r\nContent-Length: x\r\n\r\nab")]
    # Made-up damage: a wrong length and a broken head, each followed by an intact record.
    for bad in (good.replace(b": 2", b": 3"), b"#" + good[1:], good.replace(b"Length", b"Lengxh")):
        assert list(split_records(good + bad + good)) == [(0, good), (len(good), bad), (len(good + bad), good)]


def test_damage_to_stored_bytes_is_located(spark, tmp_path):
    # Made-up damage to written files: bytes flipped in the middle and at the start of
    # records, a byte put in, a record taken out, and the end of a file cut off.
    write_warc(pages(spark), f"{tmp_path}/a")
    one = read_warc(spark, f"{tmp_path}/a")
    assert one.where("not readable").isEmpty()
    expected = []
    for number, file in enumerate(sorted(Path(tmp_path, "a").glob("archive=*/part-*"))):
        data = file.read_bytes()
        assert gzip.decompress(data).startswith(b"WARC/")
        found = list(stored_records(data))
        page = lambda k, found=found: int(found[k][1].split(b"urn:page:")[1].split(b">")[0])
        at = [x[0] for x in found]
        new = bytearray(data)
        new[(at[20] + at[21]) // 2] ^= 64
        new[at[30]] ^= 1
        expected += [(page(20), "damaged"), (page(30), "damaged")]
        if number == 0:
            new = new[:-9]
            expected.append((page(-1), "damaged"))
        if number == 1:
            del new[at[50]:at[51]]
            new.insert(at[41] - 12, 7)
            expected += [(page(50), "missing"), (page(40), "damaged")]
        target = Path(tmp_path, "b", file.parent.name, file.name)
        target.parent.mkdir(parents=True)
        target.write_bytes(new)
    two = read_warc(spark, f"{tmp_path}/b")
    assert Counter((r.page_id, r.state) for r in damaged_records(one, two).collect()) == Counter(expected)
    assert damaged_records(two, two).where("state = 'damaged'").count() == two.where("not readable").count() > 0


def test_moved_records_are_intact(spark, tmp_path):
    # Made-up change: one page is longer in the second replica.
    table = pages(spark)
    write_warc(table, f"{tmp_path}/a")
    write_warc(table.withColumn("html", F.when(F.col("page_id") == 5, F.concat("html", F.lit("one more"))).otherwise(F.col("html"))), f"{tmp_path}/b")
    got = damaged_records(read_warc(spark, f"{tmp_path}/a"), read_warc(spark, f"{tmp_path}/b")).collect()
    assert [(r.page_id, r.state) for r in got] == [(5, "changed")]


def test_other_layouts():
    records = [b"WARC/1.0\r\nContent-Length: 2\r\n\r\n%02d\r\n\r\n" % k for k in range(9)]
    for stored in (b"".join(records), gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records)) + bytes(9)):
        assert [x[1:3] for x in stored_records(stored)] == [(x, True) for x in records]
    assert list(stored_records(b"")) == []
