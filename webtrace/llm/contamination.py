"""Find benchmark questions in documents, also with other numbers, names and units than the original."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webtrace.llm.tables import row_key, stored, unused_names

LEAST_SHARE = 0.8
MOST_BROADCAST = 250_000  # windows of benchmark items, some 20 MB in memory

# Marks before words: numbers, capitalised words inside a sentence, other capitalised words, units after a number.
NUMBER, NAME, OPENING, UNIT = MARKS = "\x01\x02\x03\x04"
WINDOW = 5
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "l", "ml", "s", "ms", "h", "min", "percent", "inch", "inches", "feet",
         "miles", "pounds", "dollars", "euros", "cents", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "meters", "metres", "kilometers", "grams", "kilograms", "liters", "litres")


def marked_text(text: Column) -> Column:
    """A text in lower case, with marks before its numbers, capitalised words and units."""
    for pattern, mark in ((r"(?=\p{N})(?<![\p{L}\p{N}])", NUMBER), (r"(?=\p{Lu}\p{Ll})(?<=[\p{L}\p{N},;]\s)", NAME),
                          (rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{NAME}])", OPENING)):
        text = F.regexp_replace(text, pattern, mark)
    unit = rf"({NUMBER}[\p{{L}}\p{{N}}]++[^\p{{L}}\p{{N}}{MARKS}]++)(?=(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))"
    return F.regexp_replace(F.lower(text), unit, f"$1{UNIT}")


def template_windows(df: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """Every ``window`` words in a row: ``id``, ``place`` in the text, ``words`` with their marks, and three templates (hashes).

    Words are runs of letters and digits, in lower case. In all templates numbers and units are placeholders.
    A capitalised word inside a sentence is a name, one that opens a sentence may be one: ``usual`` has
    placeholders for the former, ``open`` for both, and ``plain``, which fits copies in any case, for neither.
    """
    words = df.select(F.col(id_col).alias("id"), marked_text(F.col(text_col)).alias("text")).select(
        "id", F.array_remove(F.split("text", rf"[^\p{{L}}\p{{N}}{MARKS}]+"), "").alias("words"))
    marks = F.transform("words", lambda w: F.when(F.ascii(w) <= len(MARKS), F.ascii(w)).otherwise(0))
    hashes = F.transform("words", lambda w: F.xxhash64(F.when(F.ascii(w) <= len(MARKS), F.substring(w, 2, 1 << 30)).otherwise(w)))
    # Each word is hashed once. The rest is worked out for one window a row, which is compiled code.
    places = (words.where(F.size("words") >= window).select("*", marks.alias("marks"), hashes.alias("hashes"))
              .select("*", F.explode(F.sequence(F.lit(0), F.size("words") - window)).alias("place")))

    def template(placeholders: str) -> Column:
        found = []
        for k in range(window):
            mark, word = F.get("marks", F.col("place") + k), F.get("hashes", F.col("place") + k)
            kinds = [MARKS.index(p) + 1 for p in placeholders]
            stands_for = F.when(mark == MARKS.index(OPENING) + 1, MARKS.index(NAME) + 1).otherwise(mark).cast("long")
            found.append(F.when(mark.isin(kinds), stands_for).otherwise(word))
        return F.xxhash64(*found)
    return places.select("id", "place", F.slice("words", F.col("place") + 1, window).alias("words"),
                         template(NUMBER + UNIT + NAME).alias("usual"), template(MARKS).alias("open"), template(NUMBER + UNIT).alias("plain"))


def has_mark(word: Column, marks: str) -> Column:
    return F.substring(word, 1, 1).isin(*marks)


def short_items_in_lines(df: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_id_col: str,
                         item_text_col: str) -> DataFrame:
    """``id`` and ``item`` where an item shorter than a window is a whole line of a text, but for case and punctuation."""
    def words(text: Column) -> Column:
        return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")

    items = benchmark.select(F.col(item_id_col).alias("item"), words(F.col(item_text_col)).alias("words")).where(
        F.size("words").between(1, WINDOW - 1)).select("item", F.array_join("words", " ").alias("line")).distinct()
    lines = df.select(F.col(id_col).alias("id"), F.explode(F.split(text_col, "\n")).alias("line")).select(
        "id", F.array_join(words(F.col("line")), " ").alias("line"))
    return lines.join(items, "line").select("id", "item").distinct()


def find_leaks(df: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE, id_col: str = "doc_id",
               text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
               most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Documents that hold a benchmark item: their id, the item's id and the ``share`` of its windows found.

    Texts become templates, in which numbers, units and names are placeholders, and every window of five
    words of a document is looked up among those of the items. Where an item's windows lie at one offset
    in a document, the values in the placeholders must be consistent: one value of the item always stands
    for one value of the document. An item counts as held if windows at such offsets make up at least
    ``least_share`` of its different windows.

    The items' windows are sent to all executors if they are at most ``most_broadcast``, else joined by a shuffle.
    Windows that are all placeholders do not count. Items of fewer than five words, which occur by chance inside
    sentences, are held where they are a whole line. Null and empty texts and items hold and match nothing;
    repeated rows count once.
    """
    def literal(placeholders: str) -> Column:
        return F.exists("words", lambda w: ~has_mark(w, placeholders))

    items = stored(template_windows(benchmark, item_id_col, item_text_col).where(literal(NUMBER + NAME)).select(
        F.col("id").alias("item"), F.col("place").alias("item_place"), F.col("words").alias("item_words"), F.col("usual").alias("window"),
        F.explode(F.array_distinct(F.array_compact(F.array("usual", F.when(literal(NUMBER + NAME + OPENING), F.col("open")), "plain"))))
        .alias("template")).distinct())
    sizes = items.groupBy("item").agg(F.count_distinct("window").alias("windows"))
    wanted = F.broadcast(items) if items.count() <= most_broadcast else items
    # What opens a sentence is no sure name: "Tom buys" may have become "She buys", while Tom is Ann elsewhere.
    sure = F.filter(F.arrays_zip(F.col("item_words").alias("of_item"), F.col("words").alias("of_text")),
                    lambda p: ~has_mark(p["of_item"], OPENING) & ~has_mark(p["of_text"], OPENING))
    bare = F.transform(sure, lambda p: F.struct(has_mark(p["of_item"], NUMBER + NAME).alias("value"), F.ltrim(
        p["of_item"], F.lit(MARKS)).alias("of_item"), F.ltrim(p["of_text"], F.lit(MARKS)).alias("of_text")))
    values = F.transform(F.filter(bare, lambda p: p["value"] | (p["of_item"] != p["of_text"])),
                         lambda p: F.struct(p["of_item"].alias("of_item"), p["of_text"].alias("of_text")))
    looked_up = template_windows(df, id_col, text_col).select(
        "id", "place", "words", F.explode(F.array_distinct(F.array("usual", "open", "plain"))).alias("template"))
    met = looked_up.join(wanted, "template").withColumn("values", values)
    offsets = met.groupBy("id", "item", (F.col("place") - F.col("item_place")).alias("offset")).agg(
        F.collect_set("window").alias("found"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("pairs"))
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["of_item"])))
    held = offsets.where(consistent).groupBy("id", "item").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("found"))
    long = held.join(sizes, "item").select("id", "item", (F.col("found") / F.col("windows")).alias("share")).where(F.col("share") >= least_share)
    short = short_items_in_lines(df, benchmark, id_col, text_col, item_id_col, item_text_col).withColumn("share", F.lit(1.0))
    return long.unionByName(short).select(F.col("id").alias(id_col), F.col("item").alias(item_id_col), "share")


def drop_leaks(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``df`` whose texts hold no benchmark item by ``find_leaks``, whatever their ids.

    Rows that share an id, or have none, are judged by their own texts. Repeated rows stay or go together.
    """
    row, = unused_names(df, "row")
    keyed = df.withColumn(row, row_key(id_col, text_col))
    leaks = find_leaks(keyed, benchmark, id_col=row, text_col=text_col, **options).select(row).distinct()
    return keyed.join(leaks, row, "left_anti").select(df.columns)
