"""Language identification with interpolated Kneser-Ney models of character sequences.

Each language has a model of how likely a letter is after the three before it. The models share one
sorted array of hashed letter sequences for each length, with a column of log-probabilities for
each language, so one search serves all languages. The language with the lowest cross-entropy per
letter is chosen. A text is rejected if even that is clearly worse than all of the labelled texts of the
language that were held back to set this limit, or worse than blind guessing if there were none.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 4
_DISCOUNT = 0.75
#: Between texts, so that no letter is judged by the text before it.
_PAD = 0x10FFFF
_CODE_POINTS = _PAD + 1
#: Characters scored together; a longer text is scored in pieces of this size.
_BLOCK = 1 << 19
#: Letters that a text is taken to have in its score, so that long texts don't all score 1.
_SCORED_LETTERS = 20
#: Texts of fewer letters say too little to be rejected.
_LEAST_JUDGED = 20
UNKNOWN = "und"


def _hashed(grams: np.ndarray) -> np.ndarray:
    """Hash of each row of symbols; rows of symbols below 2**16 never collide."""
    out = np.zeros(len(grams), np.uint64)
    for symbols in grams.T:
        out = (out << np.uint64(16)) | symbols.astype(np.uint64)
    return out


class LanguageModels:
    """Kneser-Ney models of several languages, built from how often each has each letter sequence."""

    def __init__(self, counts: pd.DataFrame):
        """`counts`: lang, gram (`ORDER` characters, a blank for everything but letters), n."""
        self.languages = sorted(counts["lang"].unique())
        letters = sorted({c for g in counts["gram"].unique() for c in g if c != " "})[:(1 << 16) - 2]
        symbol = {" ": 0} | {c: i + 2 for i, c in enumerate(letters)}
        # 0: not a letter, 1: a letter that no model has seen. Cases share a symbol.
        self.symbols = np.fromiter((symbol.get(c.lower()[:1], 1) if (c := chr(i)).isalpha() else 0
                                    for i in range(_CODE_POINTS)), np.uint16, _CODE_POINTS)
        grams = np.array([[symbol.get(c, 1) for c in g] for g in counts["gram"]], np.uint16).reshape(-1, ORDER)
        lang = counts["lang"].map(self.languages.index).to_numpy(np.int64)
        n = counts["n"].to_numpy(np.float64)
        by_order = []
        for length in range(ORDER, 0, -1):
            by_order.append((grams, lang, n))
            # Shorter sequences count how many different letters they follow, not how often they occur.
            keys = pd.DataFrame({"lang": lang, "hash": _hashed(grams[:, 1:]), "row": np.arange(len(grams))})
            kept = keys.groupby(["lang", "hash"], sort=False)["row"].agg(["first", "size"])
            rows = kept["first"].to_numpy()
            grams, lang, n = grams[rows, 1:], lang[rows], kept["size"].to_numpy(np.float64)
        self.keys: list[np.ndarray] = []
        self.log_p: list[np.ndarray] = []
        self.contexts: list[np.ndarray] = []
        self.log_backoff: list[np.ndarray] = []
        self.floor = -np.log(len(letters) + 2.0)
        for grams, lang, n in reversed(by_order):
            self._add_order(grams, lang, n)
        self.limits = np.full(len(self.languages), -self.floor)

    @classmethod
    def from_state(cls, state: dict) -> "LanguageModels":
        """Models as broadcast to the tasks: the arrays alone travel."""
        models = cls.__new__(cls)
        models.__dict__ = state
        return models

    def _add_order(self, grams: np.ndarray, lang: np.ndarray, n: np.ndarray) -> None:
        wide = (len(self.languages),)
        contexts, at = np.unique(_hashed(grams[:, :-1]), return_inverse=True)
        total, kinds = np.zeros((len(contexts), *wide)), np.zeros((len(contexts), *wide))
        np.add.at(total, (at, lang), n)
        np.add.at(kinds, (at, lang), 1)
        backoff = np.where(total > 0, _DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        keys, first, row = np.unique(_hashed(grams), return_index=True, return_inverse=True)
        own = np.zeros((len(keys), *wide))
        own[row, lang] = np.maximum(n - _DISCOUNT, 0)
        context = at[first]
        shorter = np.exp(self._log_p(grams[first, 1:]))
        probability = own / np.maximum(total[context], 1) + backoff[context] * shorter
        self.keys.append(keys)
        self.log_p.append(np.log(probability).astype(np.float32))
        self.contexts.append(contexts)
        self.log_backoff.append(np.log(backoff).astype(np.float32))

    def _log_p(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each row's last symbol after the others, a column for each language."""
        length = grams.shape[1]
        if not length:
            return np.full((len(grams), len(self.languages)), self.floor, np.float32)
        keys, hashes = self.keys[length - 1], _hashed(grams)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        out = self.log_p[length - 1][at]
        missing = np.flatnonzero(keys[at] != hashes)
        if len(missing):
            rest = self._log_p(grams[missing, 1:])
            contexts, before = self.contexts[length - 1], _hashed(grams[missing, :-1])
            at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
            out[missing] = rest + np.where((contexts[at] == before)[:, None], self.log_backoff[length - 1][at], 0)
        return out

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per letter of each text under each model, and how many letters and word ends it has."""
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), np.int64)
        block, chars = [], 0
        for i, text in enumerate(texts):
            for start in range(0, len(text or ""), _BLOCK):
                piece = text[start:start + _BLOCK]
                if chars + len(piece) > _BLOCK and block:
                    self._add_block(block, sums, sizes)
                    block, chars = [], 0
                block.append((i, piece))
                chars += len(piece)
        if block:
            self._add_block(block, sums, sizes)
        return sums / np.maximum(sizes, 1)[:, None], sizes

    def _add_block(self, block: list[tuple[int, str]], sums: np.ndarray, sizes: np.ndarray) -> None:
        pad = chr(_PAD) * (ORDER - 1)
        joined = pad + "".join(piece + pad for _, piece in block)
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbols[points]
        blank = symbols == 0
        kept = ~blank | (points == _PAD)
        kept[1:] |= ~blank[:-1]
        place = np.concatenate(([0], np.cumsum(kept)))
        lengths = np.array([len(piece) for _, piece in block])
        starts = np.cumsum(lengths + len(pad)) - lengths
        begin, end = place[starts], place[starts + lengths]
        symbols = symbols[kept]
        log_p = self._log_p(np.lib.stride_tricks.sliding_window_view(symbols, ORDER))
        totals = np.vstack((np.zeros((1, log_p.shape[1])), np.cumsum(log_p, axis=0, dtype=np.float64)))
        letters = np.concatenate(([0], np.cumsum(symbols != 0)))
        documents, shift = np.array([i for i, _ in block]), ORDER - 1
        np.add.at(sums, documents, totals[begin - shift] - totals[end - shift])
        np.add.at(sizes, documents, np.where(letters[end] > letters[begin], end - begin, 0))

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, score and whether the text is accepted as being in that language."""
        entropy, sizes = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        score = 1 / np.exp(-_SCORED_LETTERS * (entropy - lowest[:, None])).sum(axis=1)
        named = sizes > 0
        return pd.DataFrame({"lang_pred": np.where(named, np.array(self.languages, object)[best], UNKNOWN),
                             "score": np.where(named, score, 0.0), "accepted": named & ((lowest <= self.limits[best]) | (sizes < _LEAST_JUDGED))})


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for lang, text in zip(batch["lang"], batch["text"]):
            letters = " " * (ORDER - 1) + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
            counts.update((lang, letters[i:i + ORDER]) for i in range(len(letters) - ORDER + 1))
        yield pd.DataFrame([(lang, gram, n) for (lang, gram), n in counts.items()], columns=["lang", "gram", "n"])


def fit(labelled: DataFrame, texts_per_language: int = 600, longest: int = 20_000, lang_col: str = "lang",
        text_col: str = "text") -> LanguageModels:
    """Models fitted to a sample of about `texts_per_language` different texts of each language.

    Texts enter the sample by their own hash, whole; those of over `longest` characters, null texts
    and null languages don't. A quarter of the sample sets the rejection limits instead of being
    counted. The sample bounds what reaches the Spark driver: counts of letter sequences.
    """
    known = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
             .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= longest)))
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        raise ValueError("no labelled text to learn a language from")
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / max(n, 1)))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    sample = known.where(draw < share[F.col("lang")]).distinct()
    unseen = F.pmod(F.xxhash64(F.lit("limits"), "text"), F.lit(4)) == 0
    counts = sample.where(~unseen).mapInPandas(_count_grams, "lang string, gram string, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        counts = sample.mapInPandas(_count_grams, "lang string, gram string, n long").groupBy("lang", "gram").agg(
            F.sum("n").alias("n")).toPandas()
    models = LanguageModels(counts)
    _set_limits(models, sample.where(unseen))
    return models


def _set_limits(models: LanguageModels, held_back: DataFrame) -> None:
    """Accept whatever is hardly worse than the worst of the language's held-back texts.

    The fewer there are, the likelier another text is worse than all of them, so the margin is wider.
    """
    state = held_back.sparkSession.sparkContext.broadcast(vars(models))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = LanguageModels.from_state(state.value)
        for batch in batches:
            entropy, _ = models.cross_entropy(list(batch["text"]))
            own = [models.languages.index(x) if x in models.languages else 0 for x in batch["lang"]]
            yield pd.DataFrame({"lang": batch["lang"], "entropy": entropy[np.arange(len(own)), own]})

    measured = held_back.mapInPandas(measure, "lang string, entropy double").groupBy("lang").agg(
        F.max("entropy").alias("highest"), F.count(F.lit(1)).alias("n")).collect()
    for row in measured:
        if row["lang"] in models.languages:
            models.limits[models.languages.index(row["lang"])] = row["highest"] + row["n"] ** -0.5


def _predictor(spark: SparkSession, models: LanguageModels):
    state = spark.sparkContext.broadcast(vars(models))

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return LanguageModels.from_state(state.value).predict(list(texts))

    return predict


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, accepted) of every row, from its whole text and nothing else.

    `lang_pred` is `und`, with score 0 and not accepted, if the text is null or has no letters. The
    score lies between 0 and 1: how much likelier the language is than the others, over 20 letters.
    """
    found = _predictor(docs.sparkSession, models)(F.col(text_col)).alias("found")
    return docs.select(F.col(id_col).alias("doc_id"), found).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """The rows of `docs`, unchanged, whose text is accepted as being in one of the languages."""
    return docs.where(_predictor(docs.sparkSession, models)(F.col(text_col))["accepted"])
