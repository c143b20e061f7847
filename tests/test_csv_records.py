"""Reading CSV contents against a parser that goes byte by byte. All contents are made up for the tests."""

import random

from tidemark.plans import exports
from tidemark.sources.csv_records import read_csv_contents, records
from tidemark.sources.targets import Target


def byte_by_byte(data, n_fields):
    """(fields or None, reason or None) of each record."""
    data = data.removeprefix(b"\xef\xbb\xbf")
    out, fields, field, state, wrong, raw, i = [], [], bytearray(), "start", None, 0, 0

    def end_record():
        nonlocal fields, field, state, wrong, raw
        fields.append(bytes(field))
        if raw:
            reason = wrong or (None if len(fields) == n_fields else "field_count")
            texts = None
            if not reason:
                try:
                    texts = [f.decode() for f in fields]
                except UnicodeDecodeError:
                    reason = "invalid_utf8"
            out.append((texts, reason))
        fields, field, state, wrong, raw = [], bytearray(), "start", None, 0

    while i < len(data):
        c = data[i:i + 1]
        if state == "quoted":
            if c == b'"' and data[i + 1:i + 2] == b'"':
                field += c
                i += 1
            elif c == b'"':
                state = "closed"
            else:
                field += c
        elif c == b"\n" or data[i:i + 2] == b"\r\n":
            i += len(b"\r\n") if c == b"\r" else 1
            end_record()
            continue
        elif c == b",":
            fields.append(bytes(field))
            field, state = bytearray(), "start"
        elif c == b'"' and state == "start":
            state = "quoted"
        elif state == "closed":
            wrong = wrong or "text_after_quote"
        else:
            field += c
            state = "plain"
        raw += 1
        i += 1
    if raw:
        if state == "quoted":
            wrong = wrong or "unclosed_quote"
        end_record()
    return out


def test_random_bytes():
    pick = random.Random(11)
    parts = [b",", b",", b"\r\n", b"\n", b"\r", b'"', b'""', b"a", "é".encode(), b"\xff", b" ", b'","', b"\xef\xbb\xbf"]
    for _ in range(20_000):
        data = b"".join(pick.choices(parts, k=pick.randint(0, 14)))
        assert [r[:2] for r in records(data, 3)] == byte_by_byte(data, 3), data


def test_long_contents_take_linear_time():
    body = b'"' + b'""x' * 300_000 + b'",b,c\n'
    assert [len(r[0][0]) for r in records(body, 3)] == [600_000]
    assert [r[1] for r in records(b"a" * 3_000_000 + b'"' * 99, 3)] == ["field_count"]


def test_exports_load_into_two_tables(spark, scratch):
    header = b"ref,company,date,hours\r\n"
    files = [(1, header + b'a,"Lee, ""Ltd""",2024-01-01,1.5\r\n\r\n,,,\nx,y\nb,\xff,d,1\n'), (2, b""), (3, b"id,company\n1,2\n"), (4, None),
             (5, b"\xef\xbb\xbf" + header + b"a,b,c,d"), (6, header), (7, b'"ref","company","date","hours"\nq,"r"s,t,u\nv,w,x,"y\n')]
    frame = spark.createDataFrame(files, "export_id long, content binary").repartition(3)
    rows = exports.load_records(frame, Target(f"{scratch}/records"), Target(f"{scratch}/broken"))
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, 1, "a", 'Lee, "Ltd"', "2024-01-01", "1.5"), (1, 2, "", "", "", ""), (5, 1, "a", "b", "c", "d")]
    assert sorted(map(tuple, spark.read.parquet(f"{scratch}/records").collect())) == sorted(map(tuple, rows.collect()))
    broken = spark.read.parquet(f"{scratch}/broken").collect()
    assert sorted((r.export_id, r.record_no or 0, r.reason, bytes(r.record)) for r in broken) == [
        (1, 3, "field_count", b"x,y"), (1, 4, "invalid_utf8", b"b,\xff,d,1"), (3, 0, "other_header", b"id,company"),
        (7, 1, "text_after_quote", b'q,"r"s,t,u'), (7, 2, "unclosed_quote", b'v,w,x,"y\n')]


def test_no_files(spark):
    assert read_csv_contents(spark.createDataFrame([], "id long, content binary"), "id", "content", ["a"]).collect() == []
