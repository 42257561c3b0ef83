"""Finding benchmark questions in training text, also with other numbers, names or units.

Texts are turned into templates: numbers, units after a number, and names inside a sentence
become typed placeholders. A capitalised word that starts a sentence is read both ways, as a word and
as a name. Windows of the template of a benchmark item are joined by hash with
those of all documents. A window counts if the words in its placeholders are the item's own or fit
those of the other windows at the same alignment: the same value in the item is the same value in the
document. Documents that cover enough of an item, or hold a long passage of it, are reported.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.sources.sinks import materialize

UNITS = ["%", "km", "m", "cm", "mm", "kg", "g", "mg", "t", "l", "ml", "s", "min", "h", "km/h", "mph",
         "miles", "mile", "meters", "metres", "feet", "inches", "pounds", "dollars", "euros", "cents",
         "hours", "hour", "minutes", "minute", "seconds", "days", "day", "weeks", "months", "years"]
#: Shares of an item's windows that differ by no more than chance from full coverage.
COVERAGE = 0.8
WINDOW = 5
#: So many words of an item in one piece are a leak, however long the item is.
PASSAGE = 13


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[\\x09-\\x0D ]+"), "")


def _template(words: str) -> Column:
    """Words in lower case, with placeholders for numbers, units and names.

    `opens` marks words that may be names as well: those with a capital that start a sentence, and the first.
    """

    def canonical(word: Column, i: Column) -> Column:
        first = F.ascii(word)
        before = F.get(F.col(words), i - 1)
        plain = F.lower(word)

        def reads(text: Column | str, opens: Column | bool = False) -> Column:
            return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"),
                            (F.lit(opens) if isinstance(opens, bool) else opens).alias("opens"))

        return F.when(first.between(97, 122), F.when(
            plain.isin(UNITS) & (i > 0) & before.rlike("\\d"), reads("<unit>")).otherwise(reads(plain, i == 0))) \
            .when((first < 65) & word.rlike("^[^\\p{L}]*\\d"), reads("<number>", i == 0)) \
            .when((i > 0) & (word != plain) & ~before.rlike("[.!?:|\"]$"), reads("<name>")) \
            .otherwise(reads(plain, (i == 0) | (word != plain)))

    return F.transform(F.col(words), canonical)


def _windows(texts: DataFrame, key: str, at: str) -> DataFrame:
    """A hash of every run of WINDOW template words, one for each way to read the words that may be names."""
    length = F.greatest(F.size("template") - (WINDOW - 1), F.lit(0))
    runs = texts.select(key, F.posexplode(F.arrays_zip(
        *(F.slice("template", k + 1, length).alias(f"w{k}") for k in range(WINDOW)))).alias(at, "run"))
    # bit k of a reading: word k is taken as a name
    readings = F.array(*(F.array(*(F.lit(r) for r in range(2 ** WINDOW) if r & ~opens == 0))
                         for opens in range(2 ** WINDOW)))
    opens = sum((F.col(f"run.w{k}.opens").cast("int") * 2 ** k for k in range(WINDOW)), F.lit(0))
    return runs.select(key, at, "run", F.explode(F.get(readings, opens)).alias("reading")) \
        .select(key, at, F.xxhash64(*(
            F.when(F.col("reading").bitwiseAND(2 ** k) != 0, "<name>").otherwise(F.col(f"run.w{k}.text"))
            for k in range(WINDOW))).alias("window"))


def _touches(item_at: Column, slots: str) -> Column:
    """Whether the window that starts at `item_at` holds one of the slots."""
    return F.exists(slots, lambda s: s.at.between(item_at, item_at + (WINDOW - 1)))


def _has_passage() -> Column:
    """Whether the windows found at one alignment hold PASSAGE words without a gap."""
    more = PASSAGE - WINDOW
    return F.exists("found", lambda at: F.size(F.array_intersect("found", F.sequence(at, at + more))) > more)


def _slots() -> Column:
    """The words of item and document at each placeholder inside the windows found at one alignment."""
    def bare(word: Column) -> Column:
        return F.coalesce(F.lower(F.regexp_replace(word, "[^\\p{L}\\d%]+$", "")), F.lit(""))

    def is_slot(at: Column) -> Column:
        word = F.get("template", at)
        return (word.opens | word.text.isin("<number>", "<unit>", "<name>")) \
            & F.exists("found", lambda i: at.between(i, i + (WINDOW - 1)))

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), is_slot)
    return F.transform(places, lambda at: F.struct(
        at.alias("at"), bare(F.get("words", at)).alias("item"),
        bare(F.get("doc_words", at + F.col("shift"))).alias("doc")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that they contain, whole or in a long passage.

    `docs` has doc_id and text, `benchmark` item_id and text. Returns doc_id, item_id, coverage
    (share of the item's five-word windows found: at least 0.8, or less with 13 words of the item in one
    piece) and changed (whether some of them are found only with other numbers, names or units). Each
    pair is reported once, also for repeated rows.
    Null texts, rows without an id and items of fewer than five words match nothing. Other columns are not used.
    """
    items = materialize(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), _words(F.col("text")).alias("words"))
        .filter(f"item_id IS NOT NULL AND size(words) >= {WINDOW}").dropDuplicates(["item_id"])
        .withColumn("template", _template("words")), "benchmark-items")
    known = materialize(_windows(items, "item_id", "item_at").distinct(), "benchmark-windows")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .filter("doc_id IS NOT NULL AND text IS NOT NULL")
    templates = texts.select("doc_id", _words(F.col("text")).alias("words")) \
        .select("doc_id", _template("words").alias("template"))
    found = _windows(templates, "doc_id", "doc_at").join(known, "window") \
        .groupBy("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")) \
        .agg(F.collect_set("item_at").alias("found"))
    found = materialize(found, "benchmark-hits")

    sizes = items.select("item_id", (F.size("words") - (WINDOW - 1)).alias("windows"))

    def covered(hits: DataFrame, *more: Column) -> DataFrame:
        return hits.withColumn("passage", _has_passage()).withColumn("item_at", F.explode("found")) \
            .groupBy("doc_id", "item_id") \
            .agg(F.count_distinct("item_at").alias("n"), F.max("passage").alias("passage"), *more) \
            .join(sizes, "item_id").withColumn("coverage", F.col("n") / F.col("windows")) \
            .filter((F.col("coverage") >= COVERAGE) | F.col("passage"))

    likely = materialize(covered(found).select("doc_id", "item_id"), "benchmark-candidates")
    doc_words = texts.join(likely.select("doc_id").distinct(), "doc_id") \
        .select("doc_id", _words(F.col("text")).alias("doc_words"))
    checked = found.join(likely, ["doc_id", "item_id"]).join(items, "item_id").join(doc_words, "doc_id") \
        .withColumn("slots", _slots()).withColumn("changes", F.filter("slots", lambda s: s.item != s.doc)) \
        .withColumn("misfits", F.filter("changes", lambda s: F.exists(
            "slots", lambda other: (other.item == s.item) & (other.doc != s.doc)))) \
        .withColumn("found", F.filter("found", lambda at: ~_touches(at, "misfits")))
    as_is = F.when(~_touches(F.col("item_at"), "changes"), F.col("item_at"))
    return covered(checked, F.count_distinct(as_is).alias("same")) \
        .select("doc_id", "item_id", "coverage", (F.col("same") < F.col("n")).alias("changed"))
