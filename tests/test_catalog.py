"""Artifact-store catalogue operators on small listings built here (odd keys included)."""

from webtrace.operators import catalog


def test_read_artifacts_returns_bytes_and_flags_missing(spark):
    files = spark.createDataFrame([
        ("s3a://b/sessions/s1/t1/observation.html", bytearray(b"<p>x</p>")),
        ("s3a://b/sessions/s1/t1/screenshot.png", bytearray(b"")),
    ], "path string, content binary")
    keys = spark.createDataFrame([
        ("s3://b/sessions/s1/t1/observation.html",),   # recorded with s3://, stored as s3a://
        ("s3://b/sessions/s1/t1/screenshot.png",),     # empty file: found, zero bytes
        ("s3://bb/sessions/s1/t1/observation.html",),  # another bucket
        ("s3://b/sessions/s1/t2/observation.html",),   # not stored
        ("http://b/sessions/s1/t1/observation.html",),  # other scheme never matches
    ], "key string")
    found = {r.key: (r.status, r.length, None if r.content is None else bytes(r.content))
             for r in catalog.read_artifacts(keys, files, "b").collect()}
    assert found == {
        "s3://b/sessions/s1/t1/observation.html": ("ok", 8, b"<p>x</p>"),
        "s3://b/sessions/s1/t1/screenshot.png": ("ok", 0, b""),
        "s3://b/sessions/s1/t2/observation.html": ("not_found", None, None),
        "http://b/sessions/s1/t1/observation.html": ("invalid", None, None),
        "s3://bb/sessions/s1/t1/observation.html": ("invalid", None, None),
    }


def test_step_html_keeps_the_greatest_path_per_step(spark):
    import gzip

    from webtrace.sources.artifacts import step_html
    files = spark.createDataFrame([
        ("s3a://b/sessions/s1/t1/observation.html", bytearray(b"<p>one</p>")),
        ("s3a://b/sessions/s1/t1/t1_page.html.gz", bytearray(gzip.compress(b"<p>two</p>"))),
        ("s3a://b/sessions/s1/t2/observation.html", bytearray(b"\xff\xfe")),  # not UTF-8
        ("s3a://b/sessions/s1/t3/screenshot.png", bytearray(b"\x89PNG")),
        ("s3a://b/sessions/s2/t1/observation.html", bytearray(b"<p>three</p>")),
    ], "path string, content binary")
    expected = {("s1", "t1"): "<p>two</p>", ("s1", "t2"): None, ("s2", "t1"): "<p>three</p>"}
    # The extra file is dropped through the broadcast path and through the shuffle fallback alike.
    for bound in (10, 0):
        got = {(r.session_id, r.step_id): r.html for r in step_html(files, max_broadcast_extra=bound).collect()}
        assert got == expected
    single = files.where("path NOT LIKE '%t1_page.html.gz'")
    got = {(r.session_id, r.step_id): r.html for r in step_html(single).collect()}
    assert got == {("s1", "t1"): "<p>one</p>", ("s1", "t2"): None, ("s2", "t1"): "<p>three</p>"}
