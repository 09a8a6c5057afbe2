"""Finding benchmark questions in training text, also when they were given other numbers or names.

Words are reduced to a template: numbers, units and names become placeholders of their type, other
words lose case and punctuation. Every word with a capital counts as a name unless it is a common
function word, so a question has one template wherever it stands. Every window of five template words is hashed and joined with the
windows of the benchmark. A document holds a question if enough of the question's windows occur in
it, and if the placeholders were filled consistently: each number or name of the question must stand
for one value throughout.

A document can hold several copies of a question with other values each, and a question can repeat its
own wording. Windows are therefore told apart by their shift, which is their place in the document less
that in the question: the windows of one copy share it, but for words that were added or left out. One
consistent copy is enough. A question whose parts are spread over the document is judged as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tutorstar.llm.staging import stage

WINDOW_WORDS = 5
#: Benchmark windows that are sent to every executor, at 24 bytes each; more of them are shuffled instead.
_MOST_SENT = 1_000_000
#: By how many words the windows of one copy can be out of step.
_MOST_ASTRAY = 4

UNITS = ("%", "$", "€", "£", "cm", "day", "days", "dollars", "euros", "feet", "ft", "g", "hours", "inches", "kg", "km", "l",
         "m", "meters", "miles", "minutes", "ml", "mm", "mph", "percent", "pounds", "seconds", "weeks", "years")
#: Words that are no names when they begin with a capital, in English, German, French and Spanish.
FUNCTION_WORDS = tuple(sorted(set("""
    a about after all also although am an and another any are as at because been before being both but by can could did do does
    during each either every few for from had has have he her here his how i if in into is it its let many may might more most much
    must my neither no nor not of on one only or other our out over shall she should since so some such than that the their them then
    there these they this those though through to under until up was we were what when where whether which while who whom whose why
    will with within without would yes you your
    aber alle als also am an auch auf aus bei bis da damit dann das dass dem den denn der des die dies diese dieser dieses doch du durch
    ein eine einem einen einer eines er es für hat hatte ich ihr im in ist jede jeder jedes kann kein keine man mit nach nicht noch nun
    nur ob oder ohne seit sein seine sich sie sind so über um und uns unter vom von vor wann war waren warum was wegen welche welcher
    welches wem wen wenn wer werden wie wieviel wir wird wo zu zum zur zwischen
    alors après au aucun aussi autre aux avant avec car ce cela ces cet cette chaque combien comme comment dans de depuis des donc du elle
    elles en entre est et eux il ils je la le les leur leurs lors lorsque mais même ne nous on ont ou où par parce pendant peut plus pour
    pourquoi quand que quel quelle quelles quels qui quoi sa sans se ses si son sont sous sur ta tous tout toute toutes très tu un une vers
    vous à était
    al algunos antes aquel aquella así aunque cada como con contra cual cuál cuáles cuando cuándo cuánta cuántas cuánto cuántos cuya cuyo
    de del desde después donde dónde durante e el él ella ellas ellos en entonces entre era es esa ese eso esta está estas este esto estos
    fue ha hasta hay la las lo los más me mi mientras muy ni no nos o otra otro para pero por porque pues que qué quien quién se según ser
    si sí sin sobre son su sus también tan todo todos tras tu un una unas unos y ya yo
""".split())))
_NUMBER, _UNIT, _NAME = "<number>", "<unit>", "<name>"
_AROUND = ".,;:!?\"'()[]{}|*#&-"


def _template_word(word: Column) -> Column:
    """The type of a word or the word itself, whatever stands before it."""
    bare, initial = F.lower(word), F.substring(word, 1, 1)
    named = (initial != F.lower(initial)) & ~bare.isin(*FUNCTION_WORDS)
    return F.when(bare.rlike("[0-9]"), _NUMBER).when(bare.isin(*UNITS), _UNIT).when(named, _NAME).otherwise(bare)


def template_windows(texts: DataFrame, key: str, text: str) -> DataFrame:
    """(key, at, hash, values) of every window: `values` holds the words behind its placeholders, by place."""
    words = texts.select(F.col(key), F.filter(F.split(F.col(text), r"\s+"), lambda w: w != "").alias("words"))
    words = words.where(F.size("words") >= WINDOW_WORDS).select(key, F.transform("words", lambda w: F.btrim(w, F.lit(_AROUND))).alias("words"))
    typed = words.select(key, "words", F.transform("words", _template_word).alias("typed"))
    filled = F.transform("typed", lambda t, i: F.when(t.isin(_NUMBER, _UNIT, _NAME), F.get("words", i)))
    hashed = typed.select(key, F.transform("typed", lambda t: F.xxhash64(t)).alias("hashed"), filled.alias("filled"))
    window = F.transform(F.sequence(F.lit(1), F.size("hashed") - (WINDOW_WORDS - 1)), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice("hashed", i, WINDOW_WORDS)).alias("hash"), F.slice("filled", i, WINDOW_WORDS).alias("values")))
    return hashed.select(key, F.explode(window).alias("w")).select(key, "w.*")


def _consistent(slots: DataFrame, copy: list[str]) -> DataFrame:
    """Share of the question's values that stand for one value throughout each copy; null without any."""
    return (slots.select(*copy, F.explode_outer(F.arrays_zip("asked", "values")).alias("slot")).select(*copy, "slot.*").distinct()
            .groupBy(*copy, "asked").agg(F.count(F.lit(1)).alias("fillings"))
            .groupBy(*copy).agg(F.avg(F.when(F.col("asked").isNotNull(), (F.col("fillings") == 1).cast("int"))).alias("consistent")))


def _aligned(pairs: DataFrame) -> DataFrame:
    """`pairs` by copy: each copy has the windows of its own shift, and where it lacks one, that of the nearest shift."""
    shifts = pairs.select("doc_id", "item_id", "shift").distinct()
    near = shifts.select("*", F.explode(F.sequence(F.col("shift") - _MOST_ASTRAY, F.col("shift") + _MOST_ASTRAY)).alias("copy"))
    near = near.join(shifts.withColumnRenamed("shift", "copy"), ["doc_id", "item_id", "copy"])
    window = F.struct(F.abs(F.col("shift") - F.col("copy")), "shift", "hash", "asked", "values").alias("w")
    return (pairs.join(near, ["doc_id", "item_id", "shift"]).groupBy("doc_id", "item_id", "copy", "asked_at").agg(F.min(window).alias("w"))
            .select("doc_id", "item_id", "copy", "w.hash", "w.asked", "w.values"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_contained: float = 0.8, least_consistent: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, contained, consistent) for every question that a document holds.

    `contained` is the share of the question's different windows that occur in the whole document,
    `consistent` the share of its values that always stand for one value, in the copy where most do.
    Null texts and texts of fewer words than a window hold nothing, and such questions are in no
    document. Repeated rows count once; rows without an id are not reported.
    """
    items = template_windows(benchmark.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("item_text"))
                             .where("item_id is not null").distinct(), "item_id", "item_text")
    sizes = items.groupBy("item_id").agg(F.count_distinct("hash").alias("windows"))
    asked = items.select("item_id", "hash", F.col("at").alias("asked_at"), F.col("values").alias("asked"))
    if asked.count() <= _MOST_SENT:
        asked = F.broadcast(asked)
    windows = template_windows(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("doc_text"))
                               .where("doc_id is not null"), "doc_id", "doc_text")
    met = windows.join(asked, "hash").withColumn("shift", F.col("at") - F.col("asked_at"))
    # Few windows meet. They are written down, so the documents are read once for all measures.
    pairs = stage(met.select("doc_id", "item_id", "hash", "asked_at", "shift", "asked", "values").distinct(), "question-windows")

    def contained(found: DataFrame, copy: list[str]) -> DataFrame:
        return (found.groupBy(*copy).agg(F.count_distinct("hash").alias("found")).join(sizes, "item_id")
                .select(*copy, (F.col("found") / F.col("windows")).alias("contained")).where(F.col("contained") >= least_contained))

    document, copy = ["doc_id", "item_id"], ["doc_id", "item_id", "copy"]
    held = stage(contained(pairs, document), "held-questions")
    likely = pairs.join(held.select(*document), document, "left_semi")
    aligned = _aligned(likely)
    whole_copies = _consistent(aligned, copy).join(contained(aligned, copy).select(*copy), copy, "left_semi")
    best = (_consistent(likely, document).unionByName(whole_copies.drop("copy"))
            .groupBy(*document).agg(F.max(F.coalesce("consistent", F.lit(1.0))).alias("consistent")))
    return (held.join(best, document).select(*document, "contained", "consistent")
            .where(F.col("consistent") >= least_consistent))
