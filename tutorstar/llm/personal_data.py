"""Personal data in text: fixed formats first, then whatever stands where such data stands.

E-mail addresses, IP addresses, card numbers and phone numbers of the usual formats are the seeds.
The word before a seed is a lexical pattern ("call", "card:"). Spark keeps a graph of patterns and
of the identifiers that follow them, and scores it in turns:

* a pattern scores as the share of all its occurrences that lead to a trusted identifier of one kind;
* an unseen identifier, such as a local phone number or an address without a dot, is trusted once
  the patterns before it, taken together, make it likely enough.

Words that stand before anything ("the") score near zero, however many seeds follow them, because
every occurrence of the word in the corpus counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorstar.llm.staging import stage

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HOST = re.compile(r"[A-Za-z0-9-]+")
# A stretch in which every numeric identifier lies whole: digits and what may stand between them.
_NUMERIC = re.compile(r"\+?[0-9][0-9 ().-]*")
# Digits are taken from the start of their run, so that long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORD_BEFORE = re.compile(r"(\S+)\s*$")
#: How far before an identifier its pattern word may begin, in characters.
_REACH = 64
#: Characters of text whose words are counted together.
_COUNTED_CHARS = 1 << 23


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[str, int, int, bool]]:
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            if match := _DOMAIN.match(text, at + 1):
                end = match.end()
                yield "email", start, end, True
            elif match := _HOST.match(text, at + 1):
                yield "email", start, match.end(), False
        at = text.find("@", max(at + 1, end))


def find_identifiers(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, certain) by start, then kind; uncertain ones have the shape but fail the format.

    Certain matches of one kind don't overlap. An uncertain one overlaps no certain match of any kind.
    """
    found = list(_emails(text)) if "@" in text else []
    for run in _NUMERIC.finditer(text):
        start, end = run.span()
        if end - start < 7:
            continue
        known = len(found)
        for match in _IP.finditer(text, start, end):
            parts = [part.lstrip("0") for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
                found.append(("ip", *match.span(), True))
        for match in _CARD.finditer(text, start, end):
            digits = _NOT_DIGIT.sub("", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *match.span(), True))
        if text[start] == "+" and (match := _PHONE.match(text, start, end)):
            if 10 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append(("phone", *match.span(), True))
        if len(found) == known:
            shape = run[0].rstrip(" ().-")
            digits = len(_NOT_DIGIT.sub("", shape))
            kind = "ip" if shape.count(".") == 3 and digits <= 12 else "phone" if 7 <= digits <= 13 else "card" if digits <= 19 else None
            if kind and digits >= 7:
                found.append((kind, start, start + len(shape), False))
    certain = [f for f in found if f[3]]
    if len(certain) < len(found):
        certain.sort(key=lambda f: f[1])
        found = certain + [f for f in found if not f[3] and not any(c[1] < f[2] and f[1] < c[2] for c in certain)]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def pattern_before(text: str, start: int) -> str | None:
    """The word before `start`, lower-cased; None at the start of a text or after a very long word."""
    match = _WORD_BEFORE.search(text[max(0, start - _REACH):start])
    return match[1].lower() if match and (match.start() or start <= _REACH) else None


_SPAN = "struct<start: int, rank: int, stop: int, certain: boolean, kind: string, pattern: string, instance: string>"
_SCANNED = f"row_id long, doc_id long, spans array<{_SPAN}>, word string, n long"
_COLUMNS = ["row_id", "doc_id", "spans", "word", "n"]


def _frame(rows: list[tuple], words: Counter) -> pd.DataFrame:
    table = pd.DataFrame(rows + [(None, None, None, w, n) for w, n in words.items()], columns=_COLUMNS)
    return table.astype({"row_id": "Int64", "doc_id": "Int64", "n": "Int64"})


def _scan(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """A row for each text with its identifiers, and rows (word, n) that count every word of every text."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, words, chars = [], Counter(), 0
            for row_id, doc_id, text in zip(batch["row_id"], batch["doc_id"], batch["text"]):
                text = text or ""
                spans = [{"start": a, "rank": KINDS.index(k), "stop": b, "certain": sure, "kind": k,
                          "pattern": pattern_before(text, a), "instance": text[a:b].lower()}
                         for k, a, b, sure in find_identifiers(text)]
                rows.append((row_id, doc_id, spans, None, None))
                words.update(text.lower().split())
                chars += len(text)
                if chars > _COUNTED_CHARS:
                    yield _frame(rows, words)
                    rows, words, chars = [], Counter(), 0
            yield _frame(rows, words)

    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).alias("text"))
    return texts.mapInPandas(scan, _SCANNED)


def _trusted(seen: DataFrame, totals: DataFrame, rounds: int, least_seeds: int, least_score: float) -> DataFrame:
    """Unseen identifiers (kind, instance, confidence) that the scored patterns lead to."""
    edges = seen.groupBy("kind", "pattern", "instance").agg(F.count(F.lit(1)).alias("times"), F.max("certain").alias("seed"))
    used = edges.select("pattern").distinct()
    occurrences = used.join(totals, used["pattern"] == totals["word"], "left").select("pattern", "n")
    edges = stage(edges.join(occurrences.hint("rebalance"), "pattern"), "pattern-graph")
    trusted = None
    for _ in range(rounds):
        belief = F.col("seed").cast("double")
        scored = edges
        if trusted is not None:
            scored = edges.join(trusted, ["kind", "instance"], "left")
            belief = F.greatest(belief, F.coalesce("confidence", F.lit(0.0)))
        scores = (scored.groupBy("kind", "pattern")
                  .agg((F.sum(F.col("times") * belief) / F.greatest(F.max("n"), F.sum("times"))).alias("score"),
                       F.sum((belief > 0).cast("int")).alias("support"))
                  .where((F.col("support") >= least_seeds) & (F.col("score") >= least_score)))
        doubt = F.exp(F.sum(F.log1p(-F.least("score", F.lit(0.999999)))))
        trusted = stage(edges.where("not seed").join(scores.hint("rebalance"), ["kind", "pattern"])
                        .groupBy("kind", "instance").agg((1 - doubt).alias("confidence")), "identifiers")
    return trusted


def find_personal_data(docs: DataFrame, rounds: int = 3, least_seeds: int = 3, least_score: float = 0.5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, spans) of every row; a span is (start, rank, stop, certain, kind, confidence).

    Offsets are code points, the end exclusive; spans are ordered by start, then by kind. `certain`
    marks matches of a fixed format. The others were found by patterns that at least `least_seeds`
    different identifiers support and that lead to one in at least `least_score` of their uses.
    Null texts count as empty and have no spans. Repeated rows and null ids each keep a row.
    """
    scanned = stage(_scan(docs, id_col, text_col), "identifiers")
    texts = scanned.where("spans is not null")
    seen = (texts.select("row_id", F.explode("spans").alias("span")).select("row_id", "span.*")
            .where(F.col("pattern").rlike(r"\p{L}\p{L}")))
    totals = scanned.where("word is not null").groupBy("word").agg(F.sum("n").alias("n"))
    trusted = _trusted(seen, totals, rounds, least_seeds, least_score)
    fields = ["start", "rank", "stop", "certain", "kind"]
    added = (seen.where("not certain").join(trusted.hint("rebalance"), ["kind", "instance"]).groupBy("row_id")
             .agg(F.collect_list(F.struct(*fields, "confidence")).alias("added")))
    sure = F.transform(F.filter("spans", lambda s: s["certain"]),
                       lambda s: F.struct(*[s[f].alias(f) for f in fields], F.lit(1.0).alias("confidence")))
    return (texts.join(added, "row_id", "left")
            .select("doc_id", F.sort_array(F.concat(sure, F.coalesce("added", F.array().cast(
                "array<struct<start: int, rank: int, stop: int, certain: boolean, kind: string, confidence: double>>")))).alias("spans")))


def as_text(spans):
    """Spans as `kind:start:end`, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
