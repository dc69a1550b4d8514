"""Find documents that contain passages of benchmark items.

An item's text is cut into windows of `window` consecutive words (a shorter item
is one window). A document is joined with a window only through the window's
rarest shingle: a document that holds the window holds that shingle too. The
shingle's place must leave room for the window within the text; then the words
are compared one by one. How rare a shingle is comes from counts over all
documents.

Everything is a DataFrame expression, and the documents are read as often for a
large benchmark as for a small one. The benchmark side of a join is broadcast up
to `BROADCAST_BYTES`. A larger one is shuffled; a table of bits, whose size is
fixed, first leaves out nearly all places of the documents that can't match.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.substring_dedup import text_keys
from civicflow.session import shared_root

SHINGLE = 3
BROADCAST_BYTES = 32 << 20
#: Rows of 64 bits in the table that tells which shingles a large benchmark may hold.
BIT_ROWS = 1 << 20
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def lower_ascii(text: str) -> Column:
    """Lower-case A to Z only; `lower` does the same, and faster, where all characters are ASCII."""
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, ascii_uppercase, ascii_lowercase)))


def words_of(text: str) -> Column:
    """Lower-case words of letters, digits and non-ASCII characters; none for null."""
    return F.coalesce(F.array_remove(F.split(lower_ascii(text), NO_WORD), ""), F.array().cast("array<string>"))


def shingle_hash(words: str, at: Column, size: int) -> Column:
    """Hash of the `size` words that start at index `at`."""
    return F.xxhash64(F.lit(size), *[F.get(F.col(words), at + i) for i in range(size)])


def item_windows(items: DataFrame, window: int, text_col: str, id_col: str) -> DataFrame:
    """(item_id, words, window_id) for every window of every item that has words."""
    n = F.size("all")
    return (items.select(F.col(id_col).alias("item_id"), words_of(text_col).alias("all")).where(n > 0)
            .select("item_id", "all", F.explode(F.sequence(F.lit(1), F.greatest(n - window, F.lit(0)) + 1)).alias("i"))
            .select("item_id", F.slice("all", F.col("i"), window).alias("words"))
            .withColumn("window_id", F.xxhash64("words")))


def window_shingles(windows: DataFrame) -> DataFrame:
    """(window_id, words, at, shingle) for every place in each distinct window."""
    size = F.least(F.size("words"), F.lit(SHINGLE))
    at = F.col("at")
    shingle = reduce(lambda rest, k: F.when(size == k, shingle_hash("words", at, k)).otherwise(rest),
                     range(1, SHINGLE), shingle_hash("words", at, SHINGLE))
    return (windows.dropDuplicates(["window_id"]).select("window_id", "words", F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("at"))
            .withColumn("shingle", shingle))


def is_small(table: DataFrame, row_bytes: Column) -> bool:
    """Whether a table may be broadcast."""
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def likely_in(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows whose `shingle` is in the table, and a few others: those that share its bit."""
    bit_row, bit = F.pmod(F.shiftright("shingle", 6), F.lit(BIT_ROWS)), F.col("shingle").bitwiseAND(63).cast("int")
    bits = table.groupBy(bit_row.alias("bit_row")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return (rows.withColumn("bit_row", bit_row).join(F.broadcast(bits), "bit_row")
            .where(F.getbit("bits", bit) == 1).drop("bit_row", "bits"))


def count_shingles(shingles: DataFrame, known: DataFrame) -> DataFrame:
    """(shingle, count) over the documents for every known shingle that they hold; others may be among them."""
    rows = shingles.select("shingle")
    found = rows.join(F.broadcast(known), "shingle") if is_small(known, F.lit(16)) else likely_in(rows, known)
    return found.groupBy("shingle").count()


def join_windows(shingles: DataFrame, rarest: DataFrame, window: int) -> DataFrame:
    """Places of the documents joined with the windows whose rarest shingle starts there.

    `text_words` are the words from index `text_from` on. A shuffle carries only
    those that a window around the place can cover.
    """
    if is_small(rarest, F.octet_length(F.array_join("words", " ")) + 16 * F.size("words") + 64):
        return shingles.withColumn("text_from", F.lit(0)).join(F.broadcast(rarest), "shingle")
    text_from = F.greatest(F.col("place") - window, F.lit(0))
    return (likely_in(shingles, rarest)
            .select("key1", "key2", "place", "shingle", text_from.alias("text_from"), F.slice("text_words", text_from + 1, 2 * window).alias("text_words"))
            .join(rarest, "shingle"))


def word_places(texts: DataFrame) -> DataFrame:
    """A row for each word of `text_words`, with its index as `place`.

    Empty texts are left out by the expression, not by a filter: Spark would move a filter
    before the column that it tests, and so cut every text into words once more.
    """
    last = F.size("text_words") - 1
    return texts.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("place"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = 13, percent: int = 5, text_col: str = "text",
                            id_col: str = "doc_id", item_text_col: str = "text", item_id_col: str = "item_id") -> DataFrame:
    """Mark the documents that hold windows of benchmark items.

    Returns every row and column of `docs` with n_words, n_hit (words inside an
    occurrence of a window), item_ids (items with such windows, sorted as
    strings) and contaminated (hit words are at least `percent` of all, and not
    none); these replace input columns of the same name. Null and empty texts
    have no words and are never contaminated; items without words match nothing.
    """
    shared_root(docs.sparkSession)
    windows = item_windows(items, window, item_text_col, item_id_col).checkpoint()
    places = window_shingles(windows).checkpoint()
    sizes = sorted({min(r[0], SHINGLE) for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()})

    texts = docs.select(*text_keys(id_col, text_col), words_of(text_col).alias("text_words"))
    hashes = [shingle_hash("text_words", F.col("place"), k) for k in sizes]
    shingles = word_places(texts).withColumn("shingle", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))

    known = places.select("shingle").distinct()
    rarest = (places.join(count_shingles(shingles, known), "shingle", "left")
              .groupBy("window_id").agg(F.first("words").alias("words"), F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "shingle", "at")).alias("rare"))
              .where("rare.n > 0").select("window_id", "words", "rare.shingle", "rare.at").checkpoint())

    start, length = F.col("place") - F.col("at"), F.size("words")
    first = start - F.col("text_from")
    hits = (join_windows(shingles, rarest, window)
            .where((start >= 0) & (first + length <= F.size("text_words")))
            .where(F.slice("text_words", F.greatest(first, F.lit(0)) + 1, length) == F.col("words"))
            .select("key1", "key2", "window_id", start.alias("start"), (start + length).alias("end")).checkpoint())

    row = ["key1", "key2"]
    before = F.max("end").over(Window.partitionBy(*row).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0))))
    covered = hits.select(*row, fresh.alias("fresh")).groupBy(*row).agg(F.sum("fresh").alias("n_hit"))
    found = (hits.select(*row, "window_id").distinct().join(windows.select("window_id", "item_id").distinct(), "window_id")
             .groupBy(*row).agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids")))
    result = covered.join(found, row, "left").withColumnsRenamed({"key1": "__key1", "key2": "__key2"}).checkpoint()
    if is_small(result, F.octet_length(F.array_join("item_ids", " ")) + 16 * F.size("item_ids") + 64):
        result = F.broadcast(result)  # the documents then stay where they are read

    rows = docs.drop("n_words", "n_hit", "item_ids", "contaminated").withColumns(dict(zip(("__key1", "__key2"), text_keys(id_col, text_col))))
    return (rows.join(result, ["__key1", "__key2"], "left").drop("__key1", "__key2")
            .withColumn("n_words", F.coalesce(F.size(F.array_remove(F.split(text_col, NO_WORD), "")), F.lit(0)).cast("long"))
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))
