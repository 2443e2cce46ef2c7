"""Benchmark decontamination: SimHash of item-sized windows, Hamming blocks, then exact similarity.

A window can only be similar enough to an item if they share most of their
shingles.  So every shingle of every text is looked up among those of the
items, and item-sized windows are placed where a document meets an item often
enough.  Windows and items get 64-bit SimHash fingerprints.  Fingerprints at
most ``RADIUS`` bits apart agree in one of ``BLOCKS`` blocks, so an equi-join
on blocks finds all of them.  For each document and item that meet this way,
the exact similarity of every window is computed in one sweep over the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from harrier.llm.common import match_ids, read_table, stored

WIDTH = 5
SIMILARITY = 0.8
BLOCKS = 29  # of 2 or 3 bits
RADIUS = BLOCKS - 1
MAX_BROADCAST_SHINGLES = 2_000_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def shingles(tokens: Column, width: int = WIDTH) -> Column:
    """Hash of the ``width`` words at each position; fewer words make one shingle of them all."""
    last = F.greatest(F.size(tokens) - width, F.lit(0))
    return F.when(F.size(tokens) == 0, F.array().cast("array<long>")).otherwise(
        F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(tokens, i, width))))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's lambdas use it."""
    return F.get(F.transform(F.array(value), body), 0)


def fingerprint(window: Column) -> Column:
    """64-bit SimHash of a list of shingles.

    The n-th occurrence of a shingle counts as a feature of its own.  So two
    lists of weighted similarity 0.8 have a cosine of 0.8 at least, and each
    bit of theirs differs with a chance of arccos(0.8) / pi = 0.205 at most.
    More than 28 of 64 bits do so in about 7 of a million cases.
    """
    def majority(features: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"),
            lambda bits, b: F.when(
                2 * F.size(F.filter(features, lambda h: F.getbit(h, b) == 1)) > F.size(features),
                bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))).otherwise(bits))

    return _let(F.sort_array(window), lambda w: _let(
        F.transform(w, lambda h, i: F.xxhash64(h, i + 1 - F.array_position(w, h))), majority))


def _block_keys(bits: Column) -> Column:
    """The blocks of a fingerprint, each with its number."""
    ends = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return F.array(*[
        F.shiftrightunsigned(bits, low).bitwiseAND(F.lit(2 ** (high - low) - 1)) + F.lit(8 * i)
        for i, (low, high) in enumerate(zip(ends, ends[1:]))])


def _window_prints(grams: Column, starts: Column, length: Column) -> Column:
    """Fingerprints of the windows of ``length`` shingles at ``starts``, those with equal shingles once."""
    def window(start: Column) -> Column:
        return F.slice(grams, start + 1, length)

    return _let(F.transform(starts, lambda s: F.xxhash64(window(s))), lambda ids: F.transform(
        F.array_distinct(ids), lambda w: fingerprint(window(F.get(starts, (F.array_position(ids, w) - 1).cast("int"))))))


def _near_prints(docs: DataFrame, met: DataFrame, items: DataFrame) -> DataFrame:
    """(text_id, entry) of the texts with a window whose fingerprint is within the radius of the item's."""
    places = met.select("text_id", "entry", "length", F.array_distinct(F.transform(
        "hits", lambda h: F.greatest(h["at"] - h["item_at"], F.lit(0)))).alias("starts")).dropDuplicates(["text_id", "entry"])
    texts = match_ids(docs.where("text is not null").select(F.xxhash64("text").alias("text_id"), "text"),
                      stored(met.select("text_id").distinct(), "met_texts"), "text_id").dropDuplicates(["text_id"])
    windows = texts.join(places, "text_id").select("text_id", "entry", F.explode(_let(words(F.col("text")), lambda tokens: _let(
        shingles(tokens), lambda grams: _window_prints(grams, F.col("starts"), F.col("length"))))).alias("window_print"))
    prints = items.dropDuplicates(["entry"]).select("entry", fingerprint(F.col("item_shingles")).alias("item_print"))
    return windows.withColumn("key", F.explode(_block_keys(F.col("window_print")))).join(
        prints.withColumn("key", F.explode(_block_keys(F.col("item_print")))), ["entry", "key"]).where(
        F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("text_id", "entry").distinct()


def _window_weights(met: DataFrame) -> DataFrame:
    """Shared weight of all windows of each document and item: (doc_id, text_id, end, entry, length, first_word, shared).

    A shingle counts in a window as often as it occurs there, but not more
    often than in the item.  So a hit counts in the windows that start at it
    or before, reach it, and start after the hit on the same shingle that is
    ``weight`` places earlier.  A running sum over the starts and ends of these
    ranges is the shared weight.  It changes only at the rows returned; the hits
    themselves are among these, as windows cut off by the text's end are best there.
    """
    pair = ["doc_id", "text_id", "end", "entry", "length"]
    hits = met.select(*pair, F.explode("hits").alias("hit")).groupBy(*pair, "hit.shingle", "hit.weight").agg(
        F.sort_array(F.collect_list("hit.at")).alias("places"))
    ranges = hits.select(*pair, F.explode(F.transform("places", lambda at, i: F.struct(
        at.alias("at"), F.when(i >= F.col("weight"), F.get("places", i - F.col("weight"))).otherwise(-1).alias("full")))).alias("hit"))
    low = F.greatest(F.col("hit.full") + 1, F.col("hit.at") - F.col("length") + 1, F.lit(0))
    steps = ranges.select(*pair, F.explode(F.array(*[
        F.struct(at.alias("first_word"), F.lit(step).alias("step"))
        for at, step in ((low, 1), (F.col("hit.at"), 0), (F.col("hit.at") + 1, -1))])).alias("change")) \
        .groupBy(*pair, "change.first_word").agg(F.sum("change.step").alias("step"))
    return steps.withColumn("shared", F.sum("step").over(Window.partitionBy(*pair).orderBy("first_word"))).drop("step")


def find_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Documents that hold a benchmark item: (doc_id, item_id, similarity, first_word), the best window of each pair.

    The similarity of a window and an item is twice the weight of their shared
    shingles over the number of shingles in both.  ``docs`` has doc_id and
    text, ``benchmark`` item_id and text.  Null and empty texts match nothing.
    An item of fewer than five words matches only a document made of the same
    words.  Repeated rows give one result row.
    """
    items = stored(benchmark.where("text is not null").select("item_id", words(F.col("text")).alias("item_words"))
                   .where("size(item_words) > 0").select(
        "item_id", F.xxhash64("item_words").alias("entry"), shingles(F.col("item_words")).alias("item_shingles"))
        .distinct(), "benchmark_items")
    marks = items.dropDuplicates(["entry"]).select(
        "entry", F.size("item_shingles").alias("length"), F.posexplode("item_shingles").alias("item_at", "shingle")) \
        .groupBy("entry", "length", "shingle").agg(F.min("item_at").alias("item_at"), F.count("*").cast("int").alias("weight"))
    # The benchmark is small next to the documents, but that is checked, not assumed.
    if marks.count() <= MAX_BROADCAST_SHINGLES:
        marks = F.broadcast(marks)
    # Of a window that is similar enough, at least this share of the item's shingles is shared.
    least_shared = similarity / (2 - similarity) - 1e-9
    met = stored(docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), words(F.col("text")).alias("tokens"))
                 .select("doc_id", "text_id", F.greatest(F.size("tokens") - (WIDTH - 1), F.lit(1)).alias("end"),
                         F.posexplode(shingles(F.col("tokens"))).alias("at", "shingle"))
                 .join(marks, "shingle").groupBy("doc_id", "text_id", "end", "entry", "length").agg(
                     F.collect_set(F.struct("at", "shingle", "item_at", "weight")).alias("hits"))
                 .where(F.size("hits") >= least_shared * F.col("length")), "benchmark_hits")
    near = met.join(_near_prints(docs, met, items), ["text_id", "entry"], "left_semi")
    size = F.least("length", F.col("end") - F.col("first_word"))
    checked = _window_weights(near).withColumn("similarity", 2 * F.col("shared") / (size + F.col("length"))).where(
        F.col("similarity") >= similarity)
    best = checked.groupBy("doc_id", "entry").agg(
        F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best"))
    return best.join(items.select("entry", "item_id"), "entry").groupBy("doc_id", "item_id").agg(
        F.max("best").alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.place")).alias("first_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; rows with a null key are kept."""
    found = stored(find_contaminated(docs, benchmark, similarity).select("doc_id").distinct(), "contaminated")
    return match_ids(docs, found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return find_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
