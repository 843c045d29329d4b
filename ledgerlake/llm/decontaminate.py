"""Benchmark decontamination by winnowing, in DataFrame functions throughout.

Words of both tables are hashed, and every run of ``GRAM`` words gets a hash of
its own. Of each ``SPAN`` neighbouring runs only the least hash is kept as a
fingerprint. Two texts that share a span of ``GRAM + SPAN - 1`` words share its
least hash, so joining fingerprints misses no such span. Each hit is then
extended along the aligned texts, word by word, to what they really share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import read_table, save_table, send_if_small

WINDOW = 10
GRAM = 4
SPAN = WINDOW - GRAM + 1
#: Fingerprints of a benchmark, up to this many (24 bytes each) are sent to all executors; larger ones are shuffled.
MOST_SENT = 500_000
#: As many benchmark texts are sent whole.
MOST_ITEMS = 10_000
PLACE_BITS = 28

# Splitting at what stands between words is faster than matching them; the ends may leave empty strings.
WORDS = r"""array_remove(split(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'
), '')"""


def words_of(df: DataFrame, key: str) -> DataFrame:
    """The key and the words of each text; a null text has none."""
    return df.select(F.col(key), F.coalesce(F.expr(WORDS), F.array().cast("array<string>")).alias("words"))


def shifted(values: str, by: int, merge: str) -> Column:
    """``merge`` of each element ``x`` of an array column with the one ``y`` that stands ``by`` places on."""
    size = f"greatest(size({values}) - {by}, 0)"
    return F.expr(f"zip_with(slice({values}, 1, {size}), slice({values}, {by + 1}, {size}), (x, y) -> {merge})")


def fingerprints(df: DataFrame, gram: int, span: int, places: bool = False) -> DataFrame:
    """Adds ``prints``: the least hash of every ``span`` neighbouring runs of ``gram`` words.

    With ``places``, the lower 28 bits of a print tell where its run begins.
    Runs and their minima are put together from shorter ones; each step is a
    column of its own, so that nothing is computed twice.
    """
    if gram == 1:
        df = df.withColumn("prints", F.expr("transform(words, word -> xxhash64(word))"))
    else:
        df = df.withColumn("prints", shifted("words", 1, "xxhash64(x, y)"))
    size = min(gram, 2)
    while size < gram:
        step = min(size, gram - size)  # the two parts may overlap
        df = df.withColumn("prints", shifted("prints", step, "xxhash64(x, y)"))
        size += step
    if places:
        df = df.withColumn("prints", F.expr(f"transform(prints, (x, place) -> shiftleft(x, {PLACE_BITS}) | place)"))
    size = 1
    while size < span:
        step = min(size, span - size)
        df = df.withColumn("prints", shifted("prints", step, "least(x, y)"))
        size += step
    return df.withColumn("prints", F.array_distinct("prints"))


def placed(df: DataFrame, gram: int, span: int, place: str) -> DataFrame:
    """One row per fingerprint: its hash as ``print`` and its place."""
    rows = fingerprints(df, gram, span, places=True).withColumn("print", F.explode("prints")).drop("prints", "words")
    return rows.withColumn(place, F.expr(f"print & {2**PLACE_BITS - 1}")).withColumn("print", F.shiftright("print", PLACE_BITS))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which words of each document stand in a benchmark passage.

    A passage is ``WINDOW`` consecutive words of an item, or all words of a
    shorter item. One row per row of ``docs`` (doc_id, text): ``doc_id``,
    ``n_words``, ``n_hit`` and the sorted ``items`` whose passages occur. Null
    texts have no words. Repeated documents each get their row, repeated items
    count once, and items without words never occur. What an item without an id
    hits counts as well, though it isn't listed.
    """
    items = save_table(words_of(benchmark, "item_id").where("size(words) > 0").distinct())
    short = [row[0] for row in items.where(f"size(words) < {WINDOW}").select(F.size("words")).distinct().collect()]
    key = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")
    texts = docs.select(key, "text")

    # Long items share winnowed prints; a short item is a single run of words.
    plans = [(GRAM, SPAN, f"size(words) >= {WINDOW}")] + [(size, 1, f"size(words) = {size}") for size in sorted(short)]
    suspects, counts = [], None
    for gram, span, chosen in plans:
        own = fingerprints(words_of(texts, "doc"), gram, span)
        own = save_table(own.select("doc", F.size("words").alias("n_words"), "prints"))
        counts = own.select("doc", "n_words") if counts is None else counts
        tests = fingerprints(items.where(chosen), gram, span).select(F.explode("prints").alias("print")).distinct()
        tests = send_if_small(save_table(tests), MOST_SENT)
        suspects.append(own.select("doc", F.explode("prints").alias("print")).join(tests, "print", "left_semi").select("doc"))
    suspects = send_if_small(save_table(reduce(DataFrame.union, suspects).distinct()), MOST_SENT)
    suspects = save_table(words_of(texts.join(suspects, "doc", "left_semi"), "doc").dropDuplicates(["doc"]))

    # The same prints with their places tell how the texts of a suspect and an item are aligned.
    hits = []
    for gram, span, chosen in plans:
        tests = send_if_small(save_table(placed(items.where(chosen), gram, span, "item_place")), MOST_SENT)
        found = placed(suspects, gram, span, "place").join(tests, "print")
        hits.append(found.select("doc", "item_id", (F.col("place") - F.col("item_place")).alias("ahead")))
    aligned = reduce(DataFrame.union, hits).distinct()

    # Extend each hit: the windows in which the aligned texts agree word by word.
    texts_of_items = send_if_small(items.toDF("item", "item_words"), MOST_ITEMS)
    both = aligned.join(suspects, "doc").join(texts_of_items, F.col("item_id").eqNullSafe(F.col("item")))
    both = both.withColumn("wide", F.expr(f"least({WINDOW}, size(item_words))"))
    starts = F.expr("""
        filter(
            sequence(greatest(0, -ahead), greatest(0, -ahead, least(size(item_words), size(words) - ahead) - wide)),
            at -> slice(words, int(at + ahead + 1), wide) = slice(item_words, int(at + 1), wide)
        )""")
    covered = F.expr("array_distinct(flatten(transform(starts, at -> sequence(at + ahead, at + ahead + wide - 1))))")
    words = both.withColumn("starts", starts).select("doc", "item_id", F.explode(covered).alias("place"))
    leaks = words.groupBy("doc").agg(
        F.count_distinct("place").alias("n_hit"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    return counts.join(leaks, "doc", "left").select(
        "doc.doc_id", F.col("n_words").cast("long").alias("n_words"), F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items found."""
    leaks = find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return leaks.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
