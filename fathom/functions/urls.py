"""URL handling: capture-URL normalisation (JVM) and link resolution (Python helper).

Normalisation of logged capture URLs is a regex projection that stays in the
JVM. Resolving a link against its page follows the WHATWG URL rules for http(s)
URLs (host lower-casing and IDNA, default ports, dot segments, backslashes,
percent-encoding of paths); it runs inside the page-parse pass on the executors.
"""

from __future__ import annotations

import re
from encodings.idna import nameprep
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_PORTS = {"http": "80", "https": "443", "ws": "80", "wss": "443", "ftp": "21"}
SPECIAL_SCHEMES = {"http", "https", "ws", "wss", "ftp", "file"}

_URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


def normalize_url_columns(url: Column) -> dict[str, Column]:
    """Columns norm_url, host, path, query of a logged URL: scheme and host lower-cased,
    default port and fragment dropped, path and query kept byte for byte, an empty path
    written '/'. URLs without 'scheme://' give nulls."""
    scheme = F.lower(F.regexp_extract(url, _URL_PARTS, 1))
    authority = F.regexp_extract(url, _URL_PARTS, 2)
    raw_path = F.regexp_extract(url, _URL_PARTS, 3)
    raw_query = F.regexp_extract(url, _URL_PARTS, 4)
    ok = url.rlike(_URL_PARTS)
    port = F.regexp_extract(authority, r":([0-9]*)$", 1)
    has_port = authority.rlike(r":[0-9]*$") & ~authority.rlike(r"^\[[^\]]*$")
    hostname = F.lower(F.when(has_port, F.regexp_replace(authority, r":[0-9]*$", "")).otherwise(authority))
    default = F.coalesce(F.create_map(*[F.lit(x) for kv in DEFAULT_PORTS.items() for x in kv])[scheme],
                         F.lit(""))
    host = F.when(has_port & (port != "") & (port != default), F.concat(hostname, F.lit(":"), port)) \
        .otherwise(hostname)
    path = F.when(raw_path == "", F.lit("/")).otherwise(raw_path)
    query = F.when(raw_query != "", F.substring(raw_query, 2, 1 << 30))
    norm = F.concat(scheme, F.lit("://"), host, path,
                    F.when(query.isNotNull(), F.concat(F.lit("?"), query)).otherwise(F.lit("")))
    return {
        "norm_url": F.when(ok, norm),
        "host": F.when(ok, host),
        "path": F.when(ok, path),
        "query": F.when(ok, query),
    }


# ----------------------------------------------------------------- WHATWG resolution

@dataclass
class Url:
    scheme: str
    userinfo: str
    host: str          # host name, lower-case, IDNA-encoded
    port: str          # '' when absent or default
    path: str          # percent-encoded path, starting with '/'
    query: str | None
    fragment: str | None

    @property
    def netloc(self) -> str:
        return self.host + (":" + self.port if self.port else "")

    def href(self) -> str:
        out = f"{self.scheme}://{self.userinfo + '@' if self.userinfo else ''}{self.netloc}{self.path}"
        if self.query is not None:
            out += "?" + self.query
        if self.fragment is not None:
            out += "#" + self.fragment
        return out


_SCHEME = re.compile(r"^([A-Za-z][A-Za-z0-9+.\-]*):")
_TAB_NL = re.compile(r"[\t\n\r]")
_FORBIDDEN_HOST = set(" #%/:<>?@[\\]^|") | {chr(c) for c in range(0x20)} | {"\x7f"}
_PATH_ESCAPE = set(' "#<>?`{}')
_QUERY_ESCAPE = set(' "#<>\'')
_FRAGMENT_ESCAPE = set(' "<>`')
_SINGLE_DOT = {".", "%2e"}
_DOUBLE_DOT = {"..", ".%2e", "%2e.", "%2e%2e"}


def _encode(s: str, escape: set) -> str:
    out = []
    for ch in s:
        o = ord(ch)
        if o < 0x21 or o > 0x7E or ch in escape:
            out.append("".join(f"%{b:02X}" for b in ch.encode("utf-8", "surrogatepass")))
        else:
            out.append(ch)
    return "".join(out)


_DEVIATIONS = re.compile("([ßς])")


def _pct_decode(s: str) -> str:
    if "%" not in s:
        return s
    raw = s.encode("utf-8", "surrogatepass")
    out = bytearray()
    i = 0
    while i < len(raw):
        if raw[i] == 0x25 and i + 2 < len(raw) and re.fullmatch(rb"[0-9A-Fa-f]{2}", raw[i + 1:i + 3]):
            out.append(int(raw[i + 1:i + 3], 16))
            i += 3
        else:
            out.append(raw[i])
            i += 1
    return out.decode("utf-8", "replace")


def _ascii_label(label: str) -> str:
    """A host label in ASCII. The letters ß and ς keep their identity, unlike in the older
    mapping that the standard library follows."""
    if not _DEVIATIONS.search(label):
        return label.encode("idna").decode("ascii") if label else ""
    mapped = "".join(p if _DEVIATIONS.fullmatch(p) else nameprep(p) for p in _DEVIATIONS.split(label))
    return "xn--" + mapped.encode("punycode").decode("ascii")


def _slashes(s: str) -> str:
    """Backslashes act as slashes before the query and fragment only."""
    end = min((k for k in (s.find("?"), s.find("#")) if k >= 0), default=len(s))
    return s[:end].replace("\\", "/") + s[end:]


def _parse_host(raw: str) -> str | None:
    if raw.startswith("["):
        return raw.lower() if raw.endswith("]") else None
    host = _pct_decode(raw)
    if not host:
        return None
    if any(ord(c) > 0x7F for c in host):
        try:
            host = ".".join(map(_ascii_label, re.split("[.\u3002\uff0e\uff61]", host)))
        except UnicodeError:
            return None
    host = host.lower()
    if any(c in _FORBIDDEN_HOST for c in host):
        return None
    return host


def _normalize_path(segments: list[str]) -> str:
    out: list[str] = []
    last = len(segments) - 1
    for i, seg in enumerate(segments):
        low = seg.lower()
        if low in _DOUBLE_DOT:
            if out:
                out.pop()
            if i == last:
                out.append("")
        elif low in _SINGLE_DOT:
            if i == last:
                out.append("")
        else:
            out.append(_encode(seg, _PATH_ESCAPE))
    return "/" + "/".join(out)


def _split_rest(rest: str):
    """Split '<path>?<query>#<fragment>' into its parts (query/fragment None if absent)."""
    fragment = None
    if "#" in rest:
        rest, fragment = rest.split("#", 1)
    query = None
    if "?" in rest:
        rest, query = rest.split("?", 1)
    return rest, query, fragment


def _finish(scheme, userinfo, host, port, path_segments, query, fragment) -> Url:
    return Url(scheme, userinfo, host, port, _normalize_path(path_segments),
               None if query is None else _encode(query, _QUERY_ESCAPE),
               None if fragment is None else _encode(fragment, _FRAGMENT_ESCAPE))


def _authority(scheme: str, rest: str) -> Url | None:
    rest = rest.lstrip("/")
    end = len(rest)
    for ch in "/?#":
        k = rest.find(ch)
        if k != -1:
            end = min(end, k)
    auth, tail = rest[:end], rest[end:]
    userinfo = ""
    if "@" in auth:
        userinfo, auth = auth.rsplit("@", 1)
        userinfo = _encode(userinfo, _PATH_ESCAPE | set("@/:;=[\\]^|"))
    port = ""
    m = re.match(r"^(.*?)(?::([0-9]*))?$", auth, re.S)
    hostpart, port_s = (m.group(1), m.group(2)) if m and not auth.startswith("[") else (auth, None)
    if auth.startswith("["):
        k = auth.rfind("]")
        hostpart, after = auth[:k + 1], auth[k + 1:]
        if after and not re.fullmatch(r":[0-9]*", after):
            return None
        port_s = after[1:] if after else None
    elif hostpart and ":" in hostpart:
        return None
    if port_s:
        port = port_s.lstrip("0") or "0"
        if len(port) > 5 or int(port) > 65535:
            return None
        if DEFAULT_PORTS.get(scheme) == port:
            port = ""
    host = _parse_host(hostpart)
    if host is None:
        return None
    path, query, fragment = _split_rest(tail)
    segments = path.split("/")[1:] if path else [""]
    return _finish(scheme, userinfo, host, port, segments, query, fragment)


def parse_absolute(url: str) -> Url | None:
    """Parse an absolute http(s) URL; None when it is not one or is invalid."""
    return resolve(url, None)


def resolve(href: str, base: Url | None) -> Url | None:
    """Resolve `href` against `base` by WHATWG rules for http(s); None when it fails or
    has a scheme other than a special one (such a link can never be crawled)."""
    s = href.strip("".join(chr(c) for c in range(0x21)))
    s = _TAB_NL.sub("", s)
    m = _SCHEME.match(s)
    if m:
        scheme = m.group(1).lower()
        if scheme not in SPECIAL_SCHEMES or scheme == "file":
            return None
        rest = _slashes(s[m.end():])
        if base is not None and scheme == base.scheme and not rest.startswith("//"):
            return _relative(rest, base)
        return _authority(scheme, rest)
    if base is None:
        return None
    return _relative(_slashes(s), base)


def other_scheme_url(href: str) -> str | None:
    """An absolute URL whose scheme is not one that is fetched (`urn:`, `file:`, `app://`), in
    the form browsers write it; None for anything else."""
    s = _TAB_NL.sub("", href.strip("".join(chr(c) for c in range(0x21))))
    m = _SCHEME.match(s)
    scheme = m.group(1).lower() if m else "http"
    if scheme in SPECIAL_SCHEMES - {"file"}:
        return None
    rest, query, fragment = _split_rest(_slashes(s[m.end():]) if scheme == "file" else s[m.end():])
    authority = ""
    if rest.startswith("//"):
        host, slash, path = rest[2:].partition("/")
        if any(c in " <>^|" for c in host):
            return None
        authority, rest = "//" + _encode(host, set()), slash + path
    elif scheme == "file":
        authority, rest = "//", "/" + rest.lstrip("/")
    # A path without a leading slash is opaque: only characters outside ASCII are encoded.
    path = _normalize_path(rest[1:].split("/")) if rest.startswith("/") else "".join(
        c if " " <= c <= "~" else _encode(c, set()) for c in rest)
    return (f"{scheme}:{authority}{path}" + ("" if query is None else "?" + _encode(query, set(' "#<>')))
            + ("" if fragment is None else "#" + _encode(fragment, _FRAGMENT_ESCAPE)))


def _relative(s: str, base: Url) -> Url | None:
    if s.startswith("//"):
        return _authority(base.scheme, s)
    if s == "":
        return Url(base.scheme, base.userinfo, base.host, base.port, base.path, base.query, None)
    if s.startswith("#"):
        return Url(base.scheme, base.userinfo, base.host, base.port, base.path, base.query,
                   _encode(s[1:], _FRAGMENT_ESCAPE))
    if s.startswith("?"):
        _, query, fragment = _split_rest(s)
        return Url(base.scheme, base.userinfo, base.host, base.port, base.path,
                   _encode(query, _QUERY_ESCAPE),
                   None if fragment is None else _encode(fragment, _FRAGMENT_ESCAPE))
    path, query, fragment = _split_rest(s)
    if path.startswith("/"):
        segments = path.split("/")[1:]
    else:
        base_segments = base.path.split("/")[1:]
        segments = base_segments[:-1] + path.split("/")
    return _finish(base.scheme, base.userinfo, base.host, base.port, segments, query, fragment)
