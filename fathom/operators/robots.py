"""Which frontier URLs a crawler may fetch under the robots.txt file of their host (RFC 9309).

Files are parsed once per host. Each host's rules for the agent travel to its URLs as one list in
order of precedence, and the first that matches decides."""

from __future__ import annotations

import re
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.functions.joins import WIDE_ROWS_MAX, bounded_broadcast
from fathom.session import cut

RULES = "array<struct<allow: boolean, rule: string, regex: string>>"
UNRESERVED = re.compile(r"%(2[dD]|2[eE]|3[0-9]|4[1-9a-fA-F]|5[0-9aA]|5[fF]|6[1-9a-fA-F]|7[0-9aA]|7[eE])")


def same_octets(path: str) -> str:
    """A path or pattern in the one form in which both are compared: characters beyond ASCII are
    percent-encoded, unreserved ones are not, and escapes are in capitals."""
    path = re.sub(r"[^\x00-\x7f]+", lambda m: quote(m[0], errors="replace"), path)
    path = UNRESERVED.sub(lambda m: chr(int(m[1], 16)), path)
    return re.sub(r"%[0-9a-fA-F]{2}", lambda m: m[0].upper(), path)


def agent_rules(text: str, agent: str) -> list[tuple[bool, str]]:
    """(allow, pattern) of all groups for `agent`, or of those for '*' when it has none."""
    groups: dict[str, list] = {}
    names, in_names = [], False
    for line in re.split(r"\r\n|\r|\n", text.removeprefix("﻿")):
        key, colon, value = line.split("#", 1)[0].partition(":")
        key, value = key.strip().lower(), value.strip()
        if colon and key == "user-agent":
            names = [*names, value.lower()] if in_names else [value.lower()]
            in_names = True
            groups.setdefault(names[-1], [])
        elif colon and key in ("allow", "disallow"):
            in_names = False
            for name in set(names) if value else ():
                groups[name].append((key == "allow", value))
    return groups.get(agent.lower(), groups.get("*", []))


def ordered_rules(status: int | None, text: str | None, agent: str) -> list[tuple[bool, str | None, str]]:
    """(allow, pattern, its regular expression), the rule with the most octets first, then allowing ones,
    then by name. A server error forbids everything, any other missing file nothing."""
    if status is not None and 500 <= status <= 599:
        return [(False, None, "")]
    if status is None or not 200 <= status <= 299:
        return []
    rules = sorted(set(agent_rules(text or "", agent)), key=lambda r: (-len(r[1].encode()), not r[0], r[1]))
    out = [(True, None, r"^/robots\.txt$")]
    for allow, rule in rules:
        body, end = (rule[:-1], "$") if rule.endswith("$") else (rule, "")
        parts = [re.sub(r"([^A-Za-z0-9/_%])", r"\\\1", same_octets(p)) for p in body.split("*")]
        out.append((allow, rule, "(?s)^" + ".*".join(parts) + end.replace("$", r"\z")))
    return out


def apply_robots_rules(urls: DataFrame, files: DataFrame, agent: str = "docsbot") -> DataFrame:
    """(url_id, url, allowed, rule) of every URL; `rule` is the pattern that decided, if any.

    `urls` has url_id, url, host and path, `files` has host, status and text, one row per host. Hosts
    without a file allow everything."""
    @F.pandas_udf(RULES)
    def parsed(status: pd.Series, text: pd.Series) -> pd.Series:
        return pd.Series([ordered_rules(None if pd.isna(s) else int(s), t, agent)
                          for s, t in zip(status, text, strict=True)], dtype=object)

    @F.pandas_udf("string")
    def octets(path: pd.Series) -> pd.Series:
        return path.map(same_octets, na_action="ignore")

    by_host = cut(files.select("host", parsed("status", "text").alias("rules")))
    size = F.aggregate("rules", F.lit(64), lambda n, r: n + 2 * F.octet_length(r["regex"]) + 32)
    found = F.get(F.filter("rules", lambda r: F.rlike("octets", r["regex"])), 0)
    return (urls.withColumn("octets", octets("path")).join(bounded_broadcast(by_host, WIDE_ROWS_MAX, row_bytes=size), "host", "left")
            .select("url_id", "url", found.alias("found"))
            .select("url_id", "url", F.coalesce("found.allow", F.lit(True)).alias("allowed"), "found.rule"))
