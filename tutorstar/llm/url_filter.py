"""Judging page addresses by site rules and by a weighted vocabulary.

A rule names a host and the start of a path; it holds for that host and all of its subdomains, and
the longest rule that fits decides. Addresses that no rule fits are searched for the terms of the
vocabulary, all at once with an Aho-Corasick automaton. A term counts only where no letter or digit
touches it. One strict term rejects the address, and so do several different soft ones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Terms that never occur in the address of a page worth keeping.
STRICT_TERMS = ("casino", "cialis", "escort", "malware", "phishing", "porn", "porno", "spam", "viagra", "warez", "xxx")
#: Terms that are harmless alone and telling together.
SOFT_TERMS = ("ads", "adult", "bet", "bets", "bonus", "cheap", "crack", "free", "jackpot", "loan", "nude", "pills", "poker",
              "sex", "slots", "track", "win", "x")

ALLOW, BLOCK = "allow", "block"
_PARTS = re.compile(r"([^/?#]*)([^?#]*)")
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def split_url(url: str | None) -> tuple[str, str]:
    """Host, A-Z lower-cased, and path of an address; both empty without a `://`."""
    _, found, rest = (url or "").partition("://")
    host, path = _PARTS.match(rest).groups() if found else ("", "")
    return host.translate(_UPPER_TO_LOWER), path


class SiteRules:
    """Rules (verdict, host, path start), found by the host's own suffixes."""

    def __init__(self, rules: Sequence[tuple[str, str, str]]):
        self.by_host: dict[str, list[tuple[str, str]]] = {}
        for verdict, host, path in rules:
            self.by_host.setdefault(host, []).append((path, verdict))

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Text and verdict of the longest rule that fits; of equally long ones, the first by text."""
        best, verdict, suffix = None, None, host
        while suffix:
            for start, rule_verdict in self.by_host.get(suffix, ()):
                rule = suffix + start
                if path.startswith(start) and (best is None or (-len(rule), rule) < (-len(best), best)):
                    best, verdict = rule, rule_verdict
            suffix = suffix.partition(".")[2]
        return best, verdict


def build_automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term.lower(), (term.lower(), False))
    for term in strict:
        automaton.add_word(term.lower(), (term.lower(), True))
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, address: str) -> tuple[int, int]:
    """How many different strict and soft terms stand in `address` with nothing alphanumeric beside them."""
    text, found = address.lower(), set()
    if len(automaton):
        for end, (term, strict) in automaton.iter(text):
            start = end + 1 - len(term)
            if not (start and text[start - 1].isalnum()) and not text[end + 1:end + 2].isalnum():
                found.add((term, strict))
    strict_hits = sum(strict for _, strict in found)
    return strict_hits, len(found) - strict_hits


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = (), strict: Sequence[str] = STRICT_TERMS,
               soft: Sequence[str] = SOFT_TERMS, least_soft: int = 2, id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict, strict_hits, soft_hits) of every row.

    The vocabulary is searched in host and path; queries and fragments are the visitor's, not the
    page's. A null address, or one without `://`, has an empty host and path, fits no rule and is
    allowed. `rules` and terms are settings of some thousand entries that every task holds.
    """
    @F.pandas_udf("host string, path string, rule string, verdict string, strict_hits int, soft_hits int")
    def judge(urls: pd.Series) -> pd.DataFrame:
        sites, automaton, rows = SiteRules(rules), build_automaton(strict, soft), []
        for url in urls:
            host, path = split_url(url)
            rule, verdict = sites.longest(host, path)
            strict_hits, soft_hits = count_terms(automaton, host + path)
            verdict = verdict or (BLOCK if strict_hits or soft_hits >= least_soft else ALLOW)
            rows.append((host, path, rule, verdict, strict_hits, soft_hits))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "strict_hits", "soft_hits"])

    return pages.select(F.col(id_col).alias("page_id"), judge(F.col(url_col)).alias("judged")).select("page_id", "judged.*")
