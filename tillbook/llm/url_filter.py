"""Allow or block URLs using glob rules, evaluating all rules in a single pass over each URL."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit, regexp_extract, translate

from tillbook.llm.frames import attach, map_texts, text_or_empty
from tillbook.llm.shift_and import GlobAutomaton, escape

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DECISION = pa.struct({"rule": pa.string(), "verdict": pa.string()})


@dataclass(frozen=True)
class UrlRule:
    """A `GlobAutomaton` pattern matched against the canonical URL, such as `.www.example.com/path?query`.

    The canonical URL is a leading dot followed by the lowercase host, the path and the query. The leading dot lets
    `*.example.com/**` match both the domain itself and its subdomains.
    """

    name: str
    glob: str
    verdict: str = BLOCK


def build_site_rules(sites: Iterable[tuple[str, str]]) -> list[UrlRule]:
    """Build rules matching a host, its subdomains and a path prefix from pairs like `("block", "example.com/en/")`.

    Rules are sorted longest first, so the longest match takes precedence. Block rules win ties.
    """
    rules = []
    for verdict, site in sites:
        host, _, path = site.partition("/")
        rules.append(
            UrlRule(site, f"*.{escape(host.lower())}/{escape(path)}**", verdict)
        )
    return sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))


def _build_keyword_rules(name: str, glob_template: str, keywords: str) -> list[UrlRule]:
    return [
        UrlRule(name, glob_template.format(keyword)) for keyword in keywords.split()
    ]


BLOCKLIST_RULES = (
    *_build_keyword_rules(
        "gambling", "*{}**", "casino poker jackpot roulette sportsbook"
    ),
    *_build_keyword_rules("adult", "*{}**", "porn xxx hentai camgirl"),
    *_build_keyword_rules(
        "spam", "*{}**", "viagra cheap-pills payday-loan warez keygen"
    ),
    *_build_keyword_rules(
        "account page", "**/{}/**", "wp-admin login signin signup cart checkout"
    ),
    *_build_keyword_rules(
        "session link", r"**\?**{}=**", "sessionid PHPSESSID replytocom"
    ),
    *_build_keyword_rules(
        "not a text", "*/**.{}", "exe apk dmg iso zip jpg png gif mp3 mp4 css"
    ),
)
"""Hosts and paths that rarely contain useful training text."""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = BLOCKLIST_RULES,
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, the name of the first matching `rule`, and its `verdict` (`default` if no rule matches).

    The host runs from the first `://` to the next `/`, `?` or `#`, so it includes any user info or port. URLs that are
    null or lack `://` get an empty host and path. URLs are never truncated. Duplicate rows are preserved, and existing
    columns with these four names are overwritten. Runs in a single scan with no shuffle.
    """
    automaton = GlobAutomaton([rule.glob for rule in rules])
    decisions = pa.array(
        [(None, default), *((rule.name, rule.verdict) for rule in rules)], _DECISION
    )

    host, path, query = (
        regexp_extract(text_or_empty(url_col), _URL_PARTS_PATTERN, group)
        for group in (1, 2, 3)
    )
    host = translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    canonical_url = concat(lit("."), host, path, query)
    decision = map_texts(
        canonical_url,
        lambda urls: decisions.take(automaton.first_match(urls) + 1),
        _DECISION,
    )
    return attach(pages.withColumns({"host": host, "path": path}), decision)
