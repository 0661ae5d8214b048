import io
import zipfile

from pyspark.sql import functions as F

from spokes.plans.ingest import mark_loaded, pending_downloads, upsert_manifest
from spokes.schemas import MANIFEST_SCHEMA
from spokes.sources import archives, feeds, listing

# The listing, archives and messages below are made up for the tests.
def listing_page(*entries):
    """A page of the object store; each entry maps element names to text."""
    parts = ["<Contents>" + "".join(f"<{k}>{v}</{k}>" for k, v in e.items()) + "</Contents>" for e in entries]
    return '<?xml version="1.0"?><ListBucketResult xmlns="urn:store">' + "".join(parts) + "</ListBucketResult>"


PAGES = [
    ("first", listing_page(
        {"Key": "202502-tripdata.zip", "ETag": "&quot;f0&quot;", "Size": 700, "StorageClass": "COLD"},
        {"Key": "202503-tripdata.zip", "ETag": "f1", "Size": 710},
        {"Key": "202503-tripdata.csv.zip", "ETag": "&quot;f2&quot;", "Size": 711},
        {"Key": "", "Size": 3},
    )),
    ("second", listing_page(
        {"Key": "202502-tripdata.zip", "ETag": "&quot;f0&quot;", "Size": 700},
        {"Key": "202504-tripdata.zip.tmp", "Size": 9},
        {"Key": "a &amp; b.txt"},
    )),
]


def test_listing_keeps_every_named_entry(spark):
    rows = listing.listing_entries(spark.createDataFrame(PAGES, "page_key string, body string")).collect()
    assert sorted((r["page_key"], r["key"], r["etag"], r["size"]) for r in rows) == [
        ("first", "202502-tripdata.zip", "f0", 700),
        ("first", "202503-tripdata.csv.zip", "f2", 711),
        ("first", "202503-tripdata.zip", "f1", 710),
        ("second", "202502-tripdata.zip", "f0", 700),
        ("second", "202504-tripdata.zip.tmp", "", 9),
        ("second", "a & b.txt", "", 0),
    ]


def test_month_resolves_to_its_one_archive(spark):
    entries = listing.listing_entries(spark.createDataFrame(PAGES, "page_key string, body string"))
    wanted = listing.period_requests(spark, [""], [(2025, 2), (2025, 3), (2025, 4)])
    out = {r["mon"]: (r["status"], r["key"]) for r in listing.resolve_periods(wanted, entries).collect()}
    assert out[2] == ("found", "202502-tripdata.zip")  # listed on two pages, still one archive
    assert out[3][0] == "ambiguous"
    assert out[4][0] == "missing"  # an unfinished upload is no archive


def test_manifest_upsert_and_pending(spark):
    manifest = spark.createDataFrame(
        [("k1", "u/k1", "old", 1, 7, "loaded", "b0", None), ("k2", "u/k2", "e2", 2, None, "downloaded", "b0", None)], MANIFEST_SCHEMA
    )
    entries = spark.createDataFrame([("k1", "new", 1), ("k2", "e2", 2), ("k3", "e3", 3)], "key string, etag string, size bigint")
    pend = {r["key"]: r["reason"] for r in pending_downloads(entries, manifest).collect()}
    assert pend == {"k1": "changed", "k3": "new"}
    records = spark.createDataFrame([("k1", "u/k1", "new", 9, "downloaded")], "source_key string, source_url string, etag string, size_bytes bigint, status string")
    import datetime as dt

    up = {r["source_key"]: r for r in upsert_manifest(manifest, records, "b1", dt.datetime(2025, 1, 1)).collect()}
    assert up["k1"]["etag"] == "new" and up["k1"]["row_count"] == 7 and up["k1"]["status"] == "downloaded"
    assert up["k2"]["batch_id"] == "b0"
    counts = spark.createDataFrame([("k2", 11), ("zz", 3)], "source_key string, loaded_rows bigint")
    marked = {r["source_key"]: r for r in mark_loaded(manifest, counts).collect()}
    assert marked["k2"]["status"] == "loaded" and marked["k2"]["row_count"] == 11 and len(marked) == 2


def _zip(members: dict) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


HEADER = "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"


def test_archives_scan_and_parse(spark):
    good = HEADER + '\nR1,classic_bike,2025-02-22 17:40:16.500,2025-02-22 17:47:22.479,"Main, St",A1,,"",40.7,-74.0,,,casual\n'
    cols = HEADER.split(",")
    reversed_csv = ",".join(reversed(cols)) + "\nmember,,,,,B2,Elm,A1,Main,2025-02-22 18:00:00,2025-02-22 17:50:00.000,electric_bike,R2\n"
    bad = HEADER + "\nR3,classic_bike,2025-02-22 17:40:16,2025-02-22 17:47:22,a,A1,b,B1,n/a,-74.0,40.7,-74.0,member\n"
    rows = [
        ("good.zip", _zip({"good.csv": good, "__MACOSX/._good.csv": "junk"})),
        ("rev.zip", _zip({"rev.csv": reversed_csv, "README.txt": "x"})),
        ("bad.zip", _zip({"bad.csv": bad})),
        ("two.zip", _zip({"a.csv": good, "b.csv": good})),
        ("none.zip", _zip({"notes.txt": "x"})),
        ("broken.zip", b"not a zip"),
    ]
    df = spark.createDataFrame(rows, "source_key string, content binary")
    members = {r["source_key"]: r["status"] for r in archives.zip_members(df).collect()}
    assert members == {"good.zip": "ok", "rev.zip": "ok", "bad.zip": "ok", "two.zip": "several_csv", "none.zip": "no_csv", "broken.zip": "bad_zip"}
    typed, failures = archives.typed_trip_rows(archives.csv_text_rows(df))
    got = {r["ride_id"]: r for r in typed.collect()}
    assert set(got) == {"R1", "R2"}
    assert got["R1"]["end_station_name"] == "" and got["R1"]["end_station_id"] == "" and got["R1"]["end_lat"] is None
    assert got["R1"]["start_station_name"] == "Main, St"
    assert got["R2"]["member_casual"] == "member" and got["R2"]["ride_id"] == "R2" and got["R2"]["end_lat"] is None
    bad_rows = {r["source_key"]: (r["reason"], r["column_name"]) for r in failures.collect()}
    assert bad_rows["bad.zip"] == ("unconvertible_value", "start_lat")


def test_feed_entries(spark):
    body = '{"last_updated": 5, "data": {"stations": [{"station_id": "1234567890123456789", "num_bikes_available": 3, "last_reported": 100, "extra": 1}, {"station_id": 7, "num_bikes_available": "4", "is_installed": 12.5}]}}'
    docs = spark.createDataFrame([(1, None, body), (2, None, '{"data": {"stations": []}}'), (3, None, '{"data": ')], "doc_id bigint, fetched_at timestamp_ntz, body string")
    rows = feeds.feed_stations(docs).orderBy("entry_index").collect()
    assert len(rows) == 2
    assert rows[0]["station_id"] == "1234567890123456789" and rows[0]["num_bikes_available"] == 3 and rows[0]["last_updated"] == 5
    assert rows[1]["station_id"] is None and rows[1]["num_bikes_available"] is None and rows[1]["is_installed"] is None


def test_message_verdicts(spark):
    data = [
        '{"station_id": "a", "last_reported": null}',
        '{"station_id": "a"}',
        '{"station_id": "a", "last_reported": "x"}',
        '{"station_id": "a", "last_reported": "7", "is_renting": true, "num_bikes_available": 12.5}',
        "[1]",
        "",
        '{"last_reported": 1',
        '{"last_reported": 1}',
    ]
    msgs = spark.createDataFrame([(str(i), None, 1, d) for i, d in enumerate(data)], "message_id string, publish_time timestamp_ntz, delivery_attempt int, data string")
    out = {r["message_id"]: r for r in feeds.validate_messages(msgs).collect()}
    assert [out[str(i)]["reason"] for i in range(len(data))] == [
        None, "missing_last_reported", "bad_value", None, "not_object", "not_json", "not_json", "missing_station_id",
    ]
    ok = out["3"]
    assert ok["last_reported"] == 7 and ok["is_renting"] == 1 and ok["num_bikes_available"] == 13


def test_only_whole_json_counts(spark):
    # Payloads made up for the test.
    good = '{"station_id": "pier", "last_reported": 7}'
    payloads = {
        good: None, f" {good}\n": None, '{"station_id": "x", "last_reported": 1, "last_reported": 2}': None, f"{good} x": "not_json",
        f"{good},{good}": "not_json", f"{good}]": "not_json", "": "not_json", "null": "not_object", "1": "not_object", '["a"]': "not_object",
        '{"station_id": null, "last_reported": null}': None, '{"station_id": "x"}': "missing_last_reported", "{": "not_json", '"]': "not_json",
    }
    rows = spark.createDataFrame([(p,) for p in payloads], "data string")
    got = {r["data"]: (r["reason"], r["last_reported"]) for r in feeds.validate_messages(rows).collect()}
    assert {p: r[0] for p, r in got.items()} == payloads
    assert got['{"station_id": "x", "last_reported": 1, "last_reported": 2}'][1] == 2
    docs = spark.createDataFrame([(1, None, '{"data": {"stations": [{"station_id": "a"}]}}'), (2, None, '{"data": {"stations": [{"station_id": "b"}]}} x')], "doc_id long, fetched_at timestamp_ntz, body string")
    assert [r["station_id"] for r in feeds.feed_stations(docs).collect()] == ["a"]


def test_archive_with_only_a_header_has_no_rows(spark):
    from spokes.schemas import TRIP_COLUMNS

    rows = []
    for key, text in (("bare.zip", ",".join(TRIP_COLUMNS)), ("line.zip", ",".join(TRIP_COLUMNS) + "\n")):
        packed = io.BytesIO()
        with zipfile.ZipFile(packed, "w") as z:
            z.writestr("trips.csv", text)
        rows.append((key, bytearray(packed.getvalue())))
    good, failures = archives.typed_trip_rows(archives.csv_text_rows(spark.createDataFrame(rows, "source_key string, content binary")))
    assert good.count() == 0 and failures.count() == 0
