"""Mix sources of documents to target weights by Pareto order sampling.

Every source has a target in words.  A document is first taken as many whole times as its
source's target holds the source.  For the rest each document has an inclusion chance; its
rank is its random odds divided by its inclusion odds, and the lowest ranks are taken until
the words of the source's target are reached.

Documents longer than a hundredth of their source (fewer than a hundred of them) are drawn
first; one that fits by less than half, or by more than the others can make up for, is passed
over for the next.  The chance of all others follows from the words still missing, so a source
ends within a two-hundredth of its target.  Only in sources made of few documents may more be
missing: less than the smallest document left out.

Chances come from a hash of id and text, so a mix is the same in every run.  Null and empty
texts have no words and are taken no times beyond the whole ones.  Repeated rows are drawn
one by one.  A null source is a source of its own and comes last.  Empty tables give an empty
mix.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.numbering import number_rows
from demandlab.session import materialize

#: Parts into which a source's ranks are cut before the one that reaches the target is sorted.
BINS = 1 << 14


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Target of each source: its part by weight, at most ``most`` times its size.

    Sources take the weights in turn, in the order of their names.  What one source can't
    take goes to the others by weight.
    """
    named = sizes.withColumn("name", F.struct(F.col("source").isNull().alias("last"), F.col("source").alias("source")))
    turn = F.element_at(F.array(*[F.lit(float(x)) for x in weights]), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = materialize(number_rows(named, "name").withColumn("weight", turn).select("source", "source_size", "weight"), "source-weights")
    full = F.col("source_size") * F.lit(float(most))
    level, before = 0.0, -1.0
    while level > before:
        held = full < F.col("weight") * F.lit(level)
        total, taken, open_ = weighed.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)),
            F.coalesce(F.sum(F.when(held, full)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0.0)),
        ).first()
        before, level = level, (share * total - taken) / open_ if open_ else level
    return weighed.select("source", "source_size", F.least(full, F.col("weight") * F.lit(level)).alias("target"))


def _rank(chance):
    """Random odds over inclusion odds, brought into 0 to 1 in the same order."""
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - chance) / chance
    return F.when(chance <= 0, 1.0).when(chance >= 1, 0.0).otherwise(odds / (1 + odds))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    The targets add up to ``share`` times the words of all documents, and no document is taken
    more than ``most`` times.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    half = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col), text), 12)
    records = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
            ((half + F.lit(0.5)) / F.lit(float(1 << 52))).alias("draw"),
        ),
        "mix-records",
    )
    sizes = records.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(most)).cast("int")
    targets = source_targets(sizes, weights, share, most).withColumn("whole", whole)
    targets = materialize(targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "source-targets")
    about = records.withColumnRenamed("source", "own").join(targets, F.col("own").eqNullSafe(F.col("source"))).drop("own")
    long_ = F.col("size") * 100 > F.col("source_size")

    # Fewer than a hundred documents can each hold over a hundredth of a source.
    ranked = about.where(long_).withColumn("rank", _rank(F.col("rest") / F.col("source_size")))
    row = F.struct("rank", "doc_id", "size")
    start = F.struct(F.col("goal").alias("left"), F.expr("CAST(array() AS array<boolean>)").alias("taken"))

    def draw(state, doc):
        others = F.col("rest") - F.col("goal")
        fits = (doc["size"] <= 2 * state["left"]) & (doc["size"] <= state["left"] + others)
        return F.struct(
            F.when(fits, state["left"] - doc["size"]).otherwise(state["left"]).alias("left"),
            F.concat(state["taken"], F.array(fits)).alias("taken"),
        )

    grouped = ranked.groupBy("source", "source_size", "target", "whole", "rest").agg(
        F.sort_array(F.collect_list(row)).alias("docs"), F.sum("size").alias("words")
    )
    goal = F.col("rest") * F.col("words") / F.col("source_size")
    drawn = grouped.withColumn("goal", goal).withColumn("end", F.aggregate("docs", start, draw))
    drawn = materialize(drawn.withColumn("missing", F.col("rest") - F.col("goal") + F.col("end.left")), "long-documents")
    pair = F.explode(F.arrays_zip("docs", F.col("end.taken").alias("taken"))).alias("doc")
    longs = drawn.select("source", "source_size", "target", "whole", pair).select(
        "doc.docs.doc_id", "source", "doc.docs.size", "source_size", "target", (F.col("whole") + F.col("doc.taken").cast("int")).alias("copies")
    )

    after = drawn.select(F.col("source").alias("of"), "missing", "words")
    left = targets.join(after, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source",
        "source_size",
        "target",
        "whole",
        F.coalesce("missing", "rest").alias("missing"),
        (F.col("source_size") - F.coalesce("words", F.lit(0))).alias("words"),
    )
    shorts = records.withColumnRenamed("source", "own").join(left, F.col("own").eqNullSafe(F.col("source"))).drop("own").where(~long_)
    chance = F.col("missing") / F.greatest("words", F.lit(1))
    shorts = shorts.withColumn("rank", _rank(chance)).withColumn("bin", F.floor(F.col("rank") * BINS))
    bins = shorts.where("missing < words").groupBy("source", "missing", "bin").agg(F.sum("size").alias("held"))
    below = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = bins.withColumn("before", F.coalesce(F.sum("held").over(below), F.lit(0)))
    last = bins.where("before < missing AND before + held >= missing").select(
        F.col("source").alias("of"), F.col("bin").alias("last"), "before"
    )
    placed = shorts.join(last, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    # A source without such a part is taken whole or not at all.
    sure = F.when(F.col("last").isNull(), F.col("missing") > 0).otherwise(F.col("bin") < F.col("last"))
    edge = F.coalesce(F.col("bin") == F.col("last"), F.lit(False))
    inside = Window.partitionBy("source").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("before") + F.sum("size").over(inside) - F.col("size") / 2
    columns = ["doc_id", "source", "size", "source_size", "target"]
    copies = lambda taken: (F.col("whole") + (taken & (F.col("size") > 0)).cast("int")).alias("copies")
    clear = placed.where(~edge).select(*columns, copies(sure))
    border = placed.where(edge).withColumn("middle", middle).select(*columns, copies(F.col("middle") <= F.col("missing")))
    return longs.unionByName(clear).unionByName(border)
