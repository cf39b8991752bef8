"""URL filtering by pattern rules that are looked up by their rarest literal token."""

from __future__ import annotations

import json
import re
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: A host with its dots and a path prefix; what a rule's own text may follow in a URL.
_SUBDOMAINS = r"^(?:[^/]*\.)?"


@dataclass(frozen=True)
class UrlRule:
    """A pattern over host and path, whole tokens that every URL it fits must hold, and what it decides."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    #: Text of a host rule; pattern rules have none and only decide where no host rule fits.
    site: str | None = None


def host_rule(verdict: str, site: str) -> UrlRule:
    """A rule for a host and its subdomains below a path prefix, such as ``example.org/es/``."""
    host, _, path = site.partition("/")
    whole = host.split(".") + path.split("/")[:-1]
    return UrlRule(_SUBDOMAINS + _quoted(site), tuple(t for t in whole if re.fullmatch("[a-z0-9]+", t)), verdict, site)


def _quoted(text: str) -> str:
    return "".join(c if c.isalnum() or c == "/" else "\\" + c for c in text)


def word_rule(*words: str) -> UrlRule:
    """Blocks hosts and paths that hold the words next to each other, joined by at most a dash, dot or underscore."""
    return UrlRule(r"(?i)(?:^|[^a-z0-9])" + "[-._]".join(words) + "(?:$|[^a-z0-9])", words, BLOCK)


#: Spam, gambling, adult, advertising and malware sites by the words that their addresses use.
UNWANTED = tuple(
    word_rule(*words.split())
    for words in (
        "casino", "poker", "jackpot", "free bets", "sports bets", "adult", "porn", "xxx", "escort", "cheap pills", "viagra",
        "spam", "link farm", "ads track", "adserver", "doubleclick", "popunder", "malware", "phishing", "warez", "keygen",
    )
)


def rules_from_table(rules: DataFrame) -> tuple[UrlRule, ...]:
    """Rules kept as data: rows with a ``verdict`` and ``site`` give host rules, rows with ``words`` (separated by spaces) block them.

    Rows with neither are left out.  Rules are configuration: the driver reads
    them and hands every task the index.
    """
    rows = rules.select("verdict", "site", "words").distinct().collect()
    return tuple(host_rule(r.verdict, r.site) if r.site else word_rule(*r.words.split()) for r in rows if (r.site and r.verdict) or (r.words or "").split())


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(known, parts, 1)), F.regexp_extract(known, parts, 2)


def _tokens(address: Column) -> Column:
    return F.array_distinct(F.filter(F.split(_lower(address), "[^a-z0-9]+"), lambda t: t != ""))


def _looked_up(token: Column, entries: dict[str, object], schema: str) -> Column:
    """The entry of a token, null if it has none, from a hash table of a few entries a slot."""
    slots = [{} for _ in range(max(1, len(entries) // 4))]
    for name, entry in entries.items():
        slots[zlib.crc32(name.encode()) % len(slots)][name] = entry
    table = F.from_json(F.lit(json.dumps(slots)), f"array<map<string, {schema}>>")
    return F.try_element_at(F.get(table, (F.crc32(token) % len(slots)).cast("int")), token)


def token_frequencies(addresses: DataFrame, rules: tuple[UrlRule, ...]) -> dict[str, int]:
    """In how many addresses each literal token of the rules occurs."""
    wanted = {t: True for rule in rules for t in rule.tokens}
    held = F.explode(F.filter(_tokens(F.col("address")), lambda t: _looked_up(t, wanted, "boolean").isNotNull())).alias("token")
    return {r.token: r.n for r in addresses.select(held).groupBy("token").agg(F.count(F.lit(1)).alias("n")).collect()}


def _rules_of(token: Column, rules: tuple[UrlRule, ...], frequencies: dict[str, int]) -> Column:
    """The rules that have a token as their rarest one."""
    by_token: dict[str, list[dict]] = {}
    for rule in rules:
        rarest = min(rule.tokens, key=lambda t: (frequencies.get(t, 0), t))
        by_token.setdefault(rarest, []).append({"pattern": rule.pattern, "verdict": rule.verdict, "site": rule.site})
    return _looked_up(token, by_token, "array<struct<pattern: string, verdict: string, site: string>>")


def judge_urls(pages: DataFrame, sites: tuple[UrlRule, ...], unwanted: tuple[UrlRule, ...] = UNWANTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's ``url``.

    The longest host rule that fits decides and is named in ``rule``.  Where
    none fits, ``rule`` is null and an address that fits one of the
    ``unwanted`` patterns is blocked, any other allowed; so are null and
    malformed URLs.  The tokens of an address fetch the rules indexed under
    them, and only those rules' patterns are run.  Token frequencies are
    counted over all pages first.  Repeated rows are kept.
    """
    rules = (*sites, *unwanted)
    host, path = split_url(F.col("url"))
    addresses = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("address", F.concat("host", "path"))
    if not rules:
        return addresses.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict"))
    frequencies = token_frequencies(addresses, rules)
    fetched = F.flatten(F.filter(F.transform(_tokens(F.col("address")), lambda t: _rules_of(t, rules, frequencies)), lambda found: found.isNotNull()))
    fitting = addresses.withColumn("fitting", F.filter(fetched, lambda r: F.rlike(F.col("address"), r.pattern)))
    named = F.filter("fitting", lambda r: r.site.isNotNull())
    longest = F.array_max(F.transform(named, lambda r: F.struct(F.length(r.site).alias("n"), r.site.alias("site"), r.verdict.alias("verdict"))))
    return fitting.withColumn("longest", longest).select(
        "page_id",
        "host",
        "path",
        F.col("longest.site").alias("rule"),
        F.coalesce("longest.verdict", F.when(F.size("fitting") > 0, BLOCK).otherwise(ALLOW)).alias("verdict"),
    )
