"""Mix the sources of a corpus to target weights, in DataFrame operations only.

Each source's words are packed into fixed-length blocks. The mix is a set of slots: a source gets as many as
its target needs, and a multinomial draw says how many of them lie in each output shard. Slots find their blocks through a
permutation of the source's block numbers, so a source is used up once before any of it repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fraudmart.llm.tables import stored, with_columns
from fraudmart.llm.text import WORD_PATTERN

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SHARD_SLOTS = 1 << 16
BUCKET_ROWS = 1024
# Multipliers of the permutations: primes, so that one of them has no factor in common with any block count.
STEPS = (611_953, 746_773, 824_741, 999_983, 1_000_003, 1_000_033, 1_000_037, 1_000_039)


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source: its words, and the words the mix should hold of it.

    Sources in code point order, null last, take the weights in turn and share all words by them. None gets
    more than `most` times what it has; what lies above goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
               .withColumn("number", F.row_number().over(order) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("cap", F.col("source_size") * most))
    # Capped sources are those whose cap is small for their weight. Words per unit of weight follow from the
    # sources up to any row being capped; the largest such value is the one at which all targets add up.
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    everything = Window.partitionBy()
    capped = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", (F.sum("source_size").over(everything) - capped) / open_weight)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "number", "source_size", "rows", "target"))


def sized_documents(docs: DataFrame, id_column: str, text_column: str, source_column: str, keep_rows: bool) -> DataFrame:
    """Number the documents and count their words; stored, so that every later step sees the same numbers."""
    rows = [F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")] if keep_rows else []
    return stored(docs.select(*rows, docs[f"`{id_column}`"].alias("id"), docs[f"`{source_column}`"].alias("source"),
                              count_words(docs[f"`{text_column}`"]).alias("size"),
                              F.monotonically_increasing_id().alias("document")), "sized")


def shard_draws(buckets: DataFrame, plan: DataFrame) -> DataFrame:
    """How many slots of each source every output shard gets, by one multinomial draw per source: number, shard, drawn.

    `first` is the source's first slot in the shard. Chance deals the slots one by one, but only counts are shuffled.
    """
    dealt = (buckets.join(plan, "number")
             .withColumn("place", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("blocks") - 1)))
             .withColumn("slot", F.explode(F.transform(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)), lambda r: r * F.col("all_blocks") + F.col("place"))))
             .where("slot < slots"))
    drawn = dealt.groupBy("number", F.pmod(F.xxhash64("number", "slot"), F.col("shards")).alias("shard")).agg(F.count("*").alias("drawn"))
    return drawn.withColumn("first", F.sum("drawn").over(Window.partitionBy("number").orderBy("shard")) - F.col("drawn"))


def mix(sized: DataFrame, targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mixed pieces: shard, slot, round, document, start and words of the document's text.

    `round` counts how often the document's block was taken before.
    """
    # Hot sources are packed in many buckets side by side; only the last block of a bucket may be short.
    docs = (sized.where("size > 0").select("source", "size", "document", "id")
            .join(targets.select("source", "number", "rows"), sized["source"].eqNullSafe(targets["source"]))
            .select("number", "size", "document", F.xxhash64("id", F.lit(7)).alias("order"), "rows")
            .withColumn("bucket", F.pmod("order", F.ceil(F.col("rows") / BUCKET_ROWS))))
    along = Window.partitionBy("number", "bucket").orderBy("order", "document")
    packed = docs.withColumn("end", F.sum("size").over(along)).withColumn("begin", F.col("end") - F.col("size"))
    buckets = stored(packed.groupBy("number", "bucket").agg(F.ceil(F.max("end") / block_words).alias("blocks"))
                     .withColumn("first", F.sum("blocks").over(Window.partitionBy("number").orderBy("bucket")) - F.col("blocks")),
                     "buckets")
    plan = (buckets.groupBy("number").agg(F.sum("blocks").alias("all_blocks"))
            .join(targets, "number")
            .withColumn("slots", F.least(F.round(F.col("target") / F.col("source_size") * F.col("all_blocks")),
                                         F.col("all_blocks") * MOST_REPEATS).cast("long"))
            .withColumn("step", F.get(F.filter(F.array(*map(F.lit, STEPS)), lambda p: F.col("all_blocks") % p != 0), F.lit(0)))
            .withColumn("shift", F.pmod(F.xxhash64("number", F.lit(11)), F.col("all_blocks")))
            .withColumn("shards", F.greatest(F.lit(1), F.round(F.sum("slots").over(Window.partitionBy()) / shard_slots)).cast("long"))
            .select("number", "all_blocks", "slots", "step", "shift", "shards"))
    plan = stored(plan, "plan")
    slots = (shard_draws(buckets, plan).join(plan, "number")
             .withColumn("slot", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("drawn") - 1)))
             .select("number", "slot", F.floor(F.col("slot") / F.col("all_blocks")).cast("int").alias("round"), "shard",
                     ((F.col("slot") % F.col("all_blocks") * F.col("step") + F.col("shift")) % F.col("all_blocks")).alias("block")))
    pieces = (packed.join(buckets.select("number", "bucket", "first"), ["number", "bucket"])
              .withColumn("at", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))))
              .withColumn("from", F.greatest("begin", F.col("at") * block_words))
              .select("number", (F.col("first") + F.col("at")).alias("block"), "document", (F.col("from") - F.col("begin")).alias("start"),
                      (F.least("end", (F.col("at") + 1) * block_words) - F.col("from")).alias("words")))
    return slots.join(pieces, ["number", "block"]).select("shard", "slot", "round", "document", "start", "words")


def mixed_amounts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How much of each document the mix takes: id, size, source_size, target and taken, all in words.

    Null and blank texts have size 0 and nothing taken. A null source is a source of its own. The mix depends
    on ids and texts only, so a rerun over the same table agrees.
    """
    sized = sized_documents(docs, id_column, text_column, source_column, keep_rows=False)
    targets = stored(source_targets(sized), "targets")
    taken = mix(sized, targets).groupBy("document").agg(F.sum("words").alias("taken"))
    return (sized.join(taken, "document", "left")
            .join(targets, sized["source"].eqNullSafe(targets["source"]))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                    block_words: int = BLOCK_WORDS, shard_column: str | None = None) -> DataFrame:
    """The mix as documents: one row per document and time it is taken, with the input's columns.

    A document taken whole keeps its text as it is. One taken in part keeps the words of its blocks, joined
    by single spaces. Documents without words are no part of a mix. n_chars, if there, follows the text.
    `shard_column` adds the output shard that a row begins in, to write the mix by; every shard mixes all sources.
    """
    sized = sized_documents(docs, id_column, text_column, source_column, keep_rows=True)
    targets = stored(source_targets(sized), "targets")
    parts = (mix(sized, targets, block_words).groupBy("document", "round")
             .agg(F.sum("words").alias("taken"), F.min_by("shard", "start").alias("shard"), F.sort_array(F.collect_list(F.struct("start", "words"))).alias("parts")))
    text = F.col("row")[text_column].cast("string")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(F.col("all_words"), (p["start"] + 1).cast("int"), p["words"].cast("int")))), " ")
    out = (sized.join(parts, "document").withColumn("whole", F.col("taken") == F.col("size"))
           .withColumn("all_words", F.when(~F.col("whole"), words))
           .withColumn("mixed", F.when(F.col("whole"), text).otherwise(cut)).select("row.*", F.col("mixed").alias("__text"), F.col("shard").alias("__shard")))
    new = {text_column: F.col("__text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("__text").cast("long")
    columns = docs.columns
    if shard_column:
        new[shard_column] = F.col("__shard")
        columns = [*[c for c in columns if c.lower() != shard_column.lower()], shard_column]
    return with_columns(out, **new).select(*[F.col(f"`{c}`") for c in columns])
