"""People who were entered twice, found by how much their names, sex and date of birth agree.

Each value speaks for a pair by how much more often it agrees within one person than between two
(probabilistic record linkage). How often two different people agree is counted over the whole table. How
often one person's entries agree, and how many pairs are one person, is learned by expectation maximisation
from the counts of each pattern of agreement, so no labelled pairs are needed.

Equal entries are compared once. Entries are compared only if they share a date of birth and a name, or
one and names that sound alike; both names and two parts of the date; or both names where a date is missing.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from math import prod

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NAMES = ["first", "last"]
FIELDS = [*NAMES, "sex", "born"]
#: Levels of agreement. A missing value has none and speaks neither for nor against a pair.
DIFFERENT, SIMILAR, EQUAL = 0, 1, 2
#: How often one person's entries reach each level, as first guessed and as if seen in this many pairs.
_GUESS, _GUESS_WEIGHT = {DIFFERENT: 0.03, SIMILAR: 0.07, EQUAL: 0.9}, 5.0
#: At most this share of all pairs is one person, which only matters in very small tables.
_MOST = 0.1
_ROUNDS = 200


@F.pandas_udf(StringType())
def plain(names: pd.Series) -> pd.Series:
    """Names without case, accents and outer spaces; missing ones become empty."""
    def of(name: str | None) -> str:
        letters = unicodedata.normalize("NFKD", (name or "").casefold())
        return unicodedata.normalize("NFC", "".join(c for c in letters if not unicodedata.combining(c))).strip()
    return names.map(of)


def _shortened(name: Column) -> Column:
    """`name`, and what is left of it without each of its letters."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)),
                          lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_union(F.array(name), without)


def _date_parts(date: Column) -> list[Column]:
    """What stays of a date, written 2010-06-04, if its day, its month or its year is mistyped."""
    return [date.substr(1, 7), F.concat(date.substr(1, 4), date.substr(8, 3)), date.substr(6, 5)]


def agreement(field: str, a: Column, b: Column) -> Column:
    """How far two values agree. Names are similar if they become equal once each loses a letter at most,
    as after most typing errors; dates if two of their parts are equal."""
    level = F.when((a == "") | (b == ""), None).when(a == b, EQUAL)
    if field in NAMES:
        level = level.when(F.arrays_overlap(_shortened(a), _shortened(b)), SIMILAR)
    if field == "born":
        level = level.when(reduce(Column.__or__, [x == y for x, y in zip(_date_parts(a), _date_parts(b))]), SIMILAR)
    return level.otherwise(DIFFERENT)


def _chance(entries: DataFrame, field: str) -> dict[int, float]:
    """How often two different people's values reach each level, over all pairs of the table."""
    counts = entries.where(F.col(field) != "").groupBy(F.col(field).alias("value")).agg(F.sum("people").cast("double").alias("n"))

    def equal_pairs(by: Column) -> float:
        return counts.groupBy(by).agg(F.sum("n").alias("n")).agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0.0

    total = counts.agg(F.sum("n")).first()[0] or 0.0
    pairs, equal, close = max(total * (total - 1) / 2, 1.0), equal_pairs(F.col("value")), 0.0
    if field in NAMES:
        forms = counts.select("value", "n", F.explode(_shortened(F.col("value"))).alias("form"))
        others = forms.select(F.col("value").alias("other"), F.col("n").alias("m"), "form")
        close = (forms.join(others, "form").where("value < other").select("value", "other", "n", "m").distinct()
                 .agg(F.sum(F.col("n") * F.col("m"))).first()[0] or 0.0)
    if field == "born":
        close = sum(equal_pairs(part) - equal for part in _date_parts(F.col("value")))
    least = 0.5 / pairs  # What never happened in this table may still happen.
    return {EQUAL: max(equal / pairs, least), SIMILAR: max(close / pairs, least), DIFFERENT: max(1 - (equal + close) / pairs, least)}


def _candidates(entries: DataFrame) -> DataFrame:
    """Pairs (a, b) of different entries that may be one person; each once."""
    first, last, born = (F.col(c) for c in ("first", "last", "born"))
    both = (first != "") & (last != "")
    keys = [F.when((born != "") & (first != ""), F.concat_ws("|", F.lit("f"), born, first)),
            F.when((born != "") & (last != ""), F.concat_ws("|", F.lit("l"), born, last)),
            F.when((born != "") & both, F.concat_ws("|", F.lit("s"), born, F.soundex(first), F.soundex(last))),
            *[F.when((born != "") & both, F.concat_ws("|", F.lit(str(i)), part, first, last)) for i, part in enumerate(_date_parts(born))]]
    values = F.struct(*FIELDS, "people")
    keyed = entries.select(values.alias("a"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
    met = keyed.join(keyed.withColumnRenamed("a", "b"), "key").where("a < b").select("a", "b")
    named = entries.where(both).select(values.alias("a"), "first", "last")
    undated = named.where("a.born = ''").withColumnRenamed("a", "b")
    with_undated = named.join(undated, ["first", "last"]).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return met.unionByName(with_undated).distinct()


def learn(patterns: dict[tuple, float], chance: dict[str, dict[int, float]], pairs: float) -> dict[tuple, float]:
    """The probability that a pair is one person, for each pattern of agreement.

    `patterns` counts the compared pairs by their levels, in the order of FIELDS; `pairs` counts all."""
    one = {field: dict(_GUESS) for field in FIELDS}
    share, weights = min(1 / max(pairs, 1.0) ** 0.5, _MOST), {}
    for _ in range(_ROUNDS):
        for levels in patterns:
            for_it = share * prod(one[f][v] for f, v in zip(FIELDS, levels) if v is not None)
            against = (1 - share) * prod(chance[f][v] for f, v in zip(FIELDS, levels) if v is not None)
            weights[levels] = for_it / (for_it + against)
        found = {levels: n * weights[levels] for levels, n in patterns.items()}
        share = min(max(sum(found.values()), 0.5) / max(pairs, 1.0), _MOST)
        for i, field in enumerate(FIELDS):
            seen = {v: _GUESS_WEIGHT * _GUESS[v] + sum(n for levels, n in found.items() if levels[i] == v) for v in _GUESS}
            one[field] = {v: n / sum(seen.values()) for v, n in seen.items()}
    return weights


def same_person_pairs(people: DataFrame, key: str, least: float = 0.5) -> DataFrame:
    """(a, b, probability): different `key`s, a below b, that are one person with at least this probability.

    `people` has first_name, last_name, sex and date_of_birth. If a key has several entries, the best
    matching ones count. Entries that agree in all four values are always one person; entries without a
    common name or date of birth are never compared. Case, accents and spaces around a value don't matter,
    and an empty value counts as missing."""
    rows = people.select(F.col(key).alias("id"), plain("first_name").alias("first"), plain("last_name").alias("last"), plain("sex").alias("sex"),
                         F.coalesce(F.date_format("date_of_birth", "yyyy-MM-dd"), F.lit("")).alias("born")).distinct().persist()
    entries = rows.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("people")).persist()
    repeated = entries.where("people > 1").select(F.struct(*FIELDS, "people").alias("a")).withColumn("b", F.col("a"))
    levels = [agreement(f, F.col(f"a.{f}"), F.col(f"b.{f}")).alias(f"{f}_level") for f in FIELDS]
    pairs = _candidates(entries).unionByName(repeated).select("a", "b", *levels).persist()

    n_pairs = F.when(F.col("a") == F.col("b"), F.col("a.people") * (F.col("a.people") - 1) / 2).otherwise(F.col("a.people") * F.col("b.people"))
    names = [f"{f}_level" for f in FIELDS]
    # There are at most 4 * 4 * 3 * 4 patterns.
    patterns = {tuple(r)[:-1]: float(r.n) for r in pairs.groupBy(*names).agg(F.sum(n_pairs).alias("n")).orderBy(*names).collect()}
    total = rows.select("id").distinct().count()
    weights = learn(patterns, {f: _chance(entries, f) for f in FIELDS}, total * (total - 1) / 2)
    surest = (EQUAL,) * len(FIELDS)
    likely = [(*levels, max(p, least) if levels == surest else p) for levels, p in weights.items() if p >= least or levels == surest]

    table = people.sparkSession.createDataFrame(likely, ", ".join(f"{n} int" for n in names) + ", probability double")
    same = reduce(Column.__and__, [pairs[n].eqNullSafe(table[n]) for n in names])
    found = pairs.join(F.broadcast(table), same).select(*[F.col(f"{side}.{f}").alias(f"{side}_{f}") for side in "ab" for f in FIELDS], "probability")
    for side in "ab":
        found = found.join(rows.select(F.col("id").alias(side), *[F.col(f).alias(f"{side}_{f}") for f in FIELDS]), [f"{side}_{f}" for f in FIELDS])
    return (found.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .agg(F.max("probability").alias("probability")))
