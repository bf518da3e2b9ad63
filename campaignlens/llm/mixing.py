"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.columns import pack, unpack
from campaignlens.llm.words import WORD_PATTERN
from campaignlens.sources.tables import fresh_path, materialize_table

BINS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Words wanted from each source: ``share`` of all words, dealt out by weight.

    ``sizes`` has one row per source (``source``, ``source_size``). Weights are
    given in code point order of the sources, repeating, a null source last. No
    target exceeds ``max_epochs`` times its source; what a full source cannot
    take is dealt to the others by weight, which ends at one common level of
    words per weight for all sources that are not full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    by_room = Window.orderBy("room", "place")
    everything = Window.partitionBy(F.lit(0))
    full_before = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               ((F.col("place") - 1) % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share)) - full_before)
                        / weight_left)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
            .select("source", "source_size", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most")
                    .alias("target")))


def mix_sources(docs: DataFrame, size: Column, quality: Column | None = None, id_col: str = "doc_id",
                source_col: str = "source", weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                max_epochs: int = 2, seed: int = 0) -> DataFrame:
    """How often each document enters a mix that meets every source's target.

    Each document draws an exponential key, ``-ln(u) / quality``, from a hash of
    its id, size and ``seed`` (Efraimidis and Spirakis). A source first gives as
    many complete epochs as fit its target; for the rest its documents are taken
    in key order until their summed sizes come nearest the words still wanted.
    The key order is cut by summing coarse key ranges first and ordering only
    the range that holds the cut, so no source is ever sorted in one task.

    Returns the input columns plus ``size``, ``source_size``, ``target`` and
    ``copies`` (how often the mix holds the document, at most ``max_epochs``).
    A document without words counts as size 0. Quality must lie in (0, 1]; null
    or less counts as the lowest, 0.01. A null source is a source of its own.
    Rows that agree in id and size share a key and stand or fall together.
    Reruns agree.
    """
    spark = docs.sparkSession
    quality = F.lit(1.0) if quality is None else quality.cast("double")
    rows = pack(docs, source=F.col(source_col), size=F.coalesce(size.cast("long"), F.lit(0)),
                quality=F.greatest(F.least(F.coalesce(quality, F.lit(0.0)), F.lit(1.0)), F.lit(0.01)),
                id=F.col(id_col))
    draw = F.xxhash64(F.lit(seed), "id", "size")
    uniform = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(2**53))
    rows = (rows.withColumn("key", F.struct((-F.log(uniform) / F.col("quality")).alias("wait"), draw.alias("draw")))
            .withColumn("bin", F.floor((1 - F.exp(-F.col("key.wait"))) * (BINS - 1)).cast("int")))
    drawn = materialize_table(rows.select("source", "size", "key", "bin"), fresh_path(spark, "mix"))

    bins = drawn.groupBy("source", "bin").agg(F.sum("size").alias("words"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, share, max_epochs)
    targets = (targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target")
                                                                                    / F.col("source_size")))
                                  .otherwise(0).cast("int"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    edge = (bins.withColumn("upto", F.sum("words").over(before)).alias("b")
            .join(targets.alias("t"), F.expr("b.source <=> t.source and upto > rest"))
            .groupBy("b.source").agg(F.min(F.struct("bin", (F.col("rest") - F.col("upto") + F.col("words"))
                                                    .alias("left"))).alias("edge"))
            .select(F.col("source").alias("edge_source"), F.col("edge.bin").alias("edge_bin"), "edge.left"))
    in_order = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    last = (drawn.alias("d").join(edge.alias("e"), F.expr("d.source <=> e.edge_source and d.bin = e.edge_bin"))
            .select("d.source", "size", "key", "left")
            .withColumn("before", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
            .filter(F.col("before") + F.col("size") / 2 <= F.col("left"))
            .groupBy(F.col("source").alias("last_source")).agg(F.max("key").alias("last_key")))
    cuts = (targets.join(edge, F.expr("source <=> edge_source"), "left")
            .join(last, F.expr("source <=> last_source"), "left").withColumnRenamed("source", "cut_source"))
    cuts = materialize_table(cuts, fresh_path(spark, "mix-cuts"))

    mixed = rows.join(cuts, F.expr("source <=> cut_source"))
    extra = ((F.col("rest") > 0)
             & (F.col("edge_bin").isNull() | (F.col("bin") < F.col("edge_bin"))
                | ((F.col("bin") == F.col("edge_bin")) & F.coalesce(F.col("key") <= F.col("last_key"), F.lit(False)))))
    return unpack(mixed, size=F.col("size"), source_size=F.col("source_size"), target=F.col("target"),
                  copies=F.col("epochs") + extra.cast("int"))


def word_count(text: str = "text") -> Column:
    """Number of words in a text column; a null text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def letter_quality(text: str = "text") -> Column:
    """A sampling quality from the text alone: 1 for plain prose, less with more digits and symbols."""
    marks = F.regexp_count(F.col(text), F.lit("[^\\p{L}\\p{M}\\s]")) / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(F.greatest(1 - 3 * marks, F.lit(0.1)), F.lit(0.1))


def label_quality(labels: DataFrame) -> DataFrame:
    """One sampling quality per labelled document: 1 if it was ever judged good, else 0.25."""
    return (labels.filter("doc_id is not null").groupBy(F.col("doc_id").alias("labelled_id"))
            .agg(F.when(F.max("quality") == 1, 1.0).otherwise(0.25).alias("judged")))


def source_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, against its source's target."""
    docs = (spark.read.parquet(f"{source_dir}/documents.parquet")
            .select("doc_id", "source", word_count().alias("words")))
    judged = label_quality(spark.read.parquet(f"{source_dir}/labels.parquet"))
    docs = docs.join(judged, docs["doc_id"] == judged["labelled_id"], "left")
    mixed = mix_sources(docs, F.col("words"), F.coalesce("judged", F.lit(0.5)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
