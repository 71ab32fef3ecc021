"""URL and storage-URI expressions.

All parsing is done with JVM regular expressions so it stays inside whole-stage code generation;
only the rare internationalised host name goes through a small Arrow UDF for punycode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme: //authority path ?query #fragment  (scheme letters per RFC 3986). As in browsers' URL
# parsing for http(s), any run of '/' or '\\' after the scheme introduces the authority.
_URL_RE = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*):[/\\]*([^/\\?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"
# Characters that the record URL type percent-encodes in path and query, with their escapes.
_URL_ESCAPES = [(" ", "%20"), ("{", "%7B"), ("}", "%7D"), ("|", "%7C"), ("^", "%5E"), ("`", "%60")]
# Default ports that normalisation drops.
_DEFAULT_PORTS = {"http": "80", "https": "443"}
MAX_URL_LENGTH = 2083


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def netloc(url) -> Column:
    """Lower-cased network location: text between the first '://' and the next '/', '?' or '#'.

    User info and port are kept. A URL without '://' gives the empty string; null stays null.
    """
    return F.lower(F.regexp_extract(_col(url), r"://([^/?#]*)", 1))


def domain(url) -> Column:
    """Network location as a grouping key: null when it is empty or absent."""
    n = netloc(url)
    return F.when(n != "", n)


def url_scheme(url) -> Column:
    return F.regexp_extract(_col(url), _URL_RE, 1)


def _parts(url):
    # Surrounding spaces and control characters are ignored, as browsers do.
    u = F.regexp_replace(_col(url), r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    scheme = F.regexp_extract(u, _URL_RE, 1)
    authority = F.regexp_extract(u, _URL_RE, 2)
    path = F.regexp_extract(u, _URL_RE, 3)
    query = F.regexp_extract(u, _URL_RE, 4)
    fragment = F.regexp_extract(u, _URL_RE, 5)
    userinfo = F.regexp_extract(authority, r"(?s)^(.*@)", 1)
    hostport = F.regexp_extract(authority, r"(?s)^(?:.*@)?(.*)$", 1)
    is_v6 = hostport.startswith("[")
    host = F.when(is_v6, F.regexp_extract(hostport, r"^(\[[^\]]*\])", 1)).otherwise(
        F.regexp_extract(hostport, r"^([^:]*)", 1))
    port = F.when(is_v6, F.regexp_extract(hostport, r"^\[[^\]]*\]:(.*)$", 1)).otherwise(
        F.regexp_extract(hostport, r"^[^:]*:(.*)$", 1))
    return scheme, userinfo, host, port, path, query, fragment


def url_is_valid(url) -> Column:
    """Scheme http or https (any case), a non-empty host and at most 2083 characters."""
    u = _col(url)
    scheme, _, host, _, _, _, _ = _parts(u)
    return (F.coalesce(F.lower(scheme).isin("http", "https"), F.lit(False))
            & (F.coalesce(F.length(host), F.lit(0)) > 0)
            & (F.length(u) <= MAX_URL_LENGTH))


def _idna_host(host: Column) -> Column:
    """Host with non-ASCII labels in punycode (IDNA ToASCII, run in the JVM by ``java.net.IDN``);
    a host that IDNA rejects (empty or over-long label) is kept as it is."""
    return F.coalesce(F.try_reflect(F.lit("java.net.IDN"), F.lit("toASCII"), host), host)


def _escape(c: Column) -> Column:
    for raw, esc in _URL_ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(esc))
    return c


def normalize_url(url) -> Column:
    """Normalised string form of a valid http(s) URL, null for an invalid one.

    Scheme and host lower-cased, default port dropped, '/' for an empty path, unsafe characters
    in path and query percent-encoded, non-ASCII host labels in punycode. Idempotent.
    """
    u = _col(url)
    scheme, userinfo, host, port, path, query, fragment = _parts(u)
    lscheme = F.lower(scheme)
    lhost = F.lower(host)
    non_ascii = lhost.rlike(r"[^\x00-\x7F]")
    host_out = F.when(non_ascii, _idna_host(F.when(non_ascii, lhost))).otherwise(lhost)
    default_port = F.when(lscheme == "http", F.lit(_DEFAULT_PORTS["http"])).when(
        lscheme == "https", F.lit(_DEFAULT_PORTS["https"]))
    port_out = F.when((port == "") | (port == default_port), F.lit("")).otherwise(F.concat(F.lit(":"), port))
    path_out = F.when(path == "", F.lit("/")).otherwise(_escape(F.replace(path, F.lit("\\"), F.lit("/"))))
    normalized = F.concat(lscheme, F.lit("://"), userinfo, host_out, port_out, path_out,
                          _escape(query), fragment)
    return F.when(url_is_valid(u), normalized)


def s3_bucket_prefix(uri):
    """(bucket, prefix) of an 's3://bucket/prefix' URI; prefix stripped of '/' at both ends.

    Both are null for a URI that does not start with 's3://'.
    """
    u = _col(uri)
    is_s3 = u.startswith("s3://")
    rest = F.substring(u, 6, 1 << 30)
    bucket = F.regexp_extract(rest, r"(?s)^([^/]*)", 1)
    prefix = F.regexp_replace(F.regexp_extract(rest, r"(?s)^[^/]*/?(.*)$", 1), r"^/+|/+$", "")
    return F.when(is_s3, bucket), F.when(is_s3, prefix)


def is_s3_path(path) -> Column:
    """Null or an 's3://' location (case-sensitive); the empty string fails."""
    p = _col(path)
    return p.isNull() | p.startswith("s3://")


def to_s3a(path) -> Column:
    """Rewrite a leading 's3://' as 's3a://', the scheme the Hadoop store lists files under."""
    return F.regexp_replace(_col(path), r"^s3://", "s3a://")
