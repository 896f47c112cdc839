r"""Benchmark passages in training documents, by a positional inverted index.

A benchmark item's windows of ``window`` words are the phrases to find (a shorter item is
one phrase).  Corpus counts of all benchmark terms choose each phrase's rarest terms; a
phrase with a term that the corpus lacks is given up.  The postings of the chosen terms
(document, position, words around) are stored, shifted by the term's offset in the phrase
and intersected, and the words around decide about the other terms.

Words are runs of digits, ASCII letters and non-ASCII characters; A-Z equal a-z and no
other letters are folded.  Null texts have no words.  Repeated documents are judged one by
one, repeated items count once per id, and other columns are ignored.

Everything is DataFrame operations, so it runs in the JVM.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.session import materialize

BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Most rows of a benchmark-sized table that is sent to all executors; larger ones are shuffled.
SMALL_ROWS = 200_000


def words(text: Column) -> Column:
    """Words as written; null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda w: w != "")


def fold(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df


def phrases(benchmark: DataFrame, window: int = 13, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``phrase_id, phrase, items``: distinct windows of all items with the ids that hold them."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(fold(F.col(text_col))).alias("words"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    cut = items.where(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
    found = cut.groupBy(F.expr(f"slice(words, at + 1, {window})").alias("phrase")).agg(F.collect_set("item").alias("items"))
    return materialize(found.select(F.monotonically_increasing_id().alias("phrase_id"), "phrase", "items"), "phrases")


def index_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store the words of every document: ``row, doc_id, text_key, n_words, words``."""
    cut = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), words(F.col(text_col)).alias("words"))
    return materialize(
        cut.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key", F.size("words").cast("long").alias("n_words"), "words"),
        "document-words",
    )


def rarest_terms(stored: DataFrame, wanted: DataFrame, terms: int = 2) -> DataFrame:
    """``phrase_id, term, offset, rank`` of each phrase's rarest terms, if the corpus has all its terms.

    Terms are compared in lower case here; case beyond A-Z is told apart when phrases are checked.
    """
    parts = wanted.select("phrase_id", F.posexplode("phrase").alias("offset", "term")).withColumn("term", F.lower("term"))
    parts = materialize(parts, "phrase-terms")
    tokens = stored.select(F.explode("words").alias("word")).select(F.lower("word").alias("term"))
    counts = tokens.join(_small(parts.select("term").distinct()), "term").groupBy("term").count()
    by_count = Window.partitionBy("phrase_id").orderBy(F.coalesce("count", F.lit(0)), "offset")
    ranked = parts.join(counts, "term", "left").withColumn("rank", F.row_number().over(by_count))
    ranked = ranked.withColumn("least", F.min(F.coalesce("count", F.lit(0))).over(Window.partitionBy("phrase_id")))
    return materialize(
        ranked.where((F.col("rank") <= terms) & (F.col("least") > 0)).select("phrase_id", "term", "offset", "rank"), "rare-terms"
    )


def postings(stored: DataFrame, rare: DataFrame, window: int = 13) -> DataFrame:
    """Inverted index ``term, row, position, from, around`` of the chosen terms.

    ``around`` holds the words that a phrase with the term can cover, the first at ``from``;
    terms that are no phrase's rarest go without.
    """
    chosen = rare.groupBy("term").agg(F.min("rank").alias("best"))
    tokens = stored.select("row", "words", F.posexplode("words").alias("position", "word"))
    held = tokens.withColumn("term", F.lower("word")).join(_small(chosen), "term")
    first = F.greatest(F.col("position") - (window - 1), F.lit(0))
    around = F.when(F.col("best") == 1, F.slice("words", first + 1, 2 * window - 1))
    return materialize(held.select("term", "row", "position", first.alias("from"), around.alias("around")), "postings")


def exact_matches(index: DataFrame, rare: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row, phrase_id, start, length, items``: every place of every phrase."""
    shifted = index.select("term", "row", "position").join(_small(rare), "term")
    shifted = shifted.select("row", "phrase_id", "rank", (F.col("position") - F.col("offset")).alias("start"))
    lists = rare.groupBy("phrase_id").agg(F.count("*").alias("lists"))
    met = shifted.where(F.col("start") >= 0).groupBy("row", "phrase_id", "start").agg(F.count("*").alias("met"))
    told = wanted.join(lists, "phrase_id").join(rare.where("rank = 1"), "phrase_id")
    both = met.join(_small(told), "phrase_id").where(F.col("met") == F.col("lists"))
    placed = both.withColumn("position", F.col("start") + F.col("offset"))
    here = F.slice("around", F.col("start") - F.col("from") + 1, F.size("phrase"))
    return (
        placed.join(index.where(F.col("around").isNotNull()), ["row", "term", "position"])
        .where(F.transform(here, fold) == F.col("phrase"))
        .select("row", "phrase_id", "start", F.size("phrase").alias("length"), "items")
    )


def near_matches(index: DataFrame, rare: DataFrame, slack: int = 3) -> DataFrame:
    """``row, phrase_id, start, shift``: the two rarest terms of a phrase up to ``slack`` words out of place."""
    shifted = index.join(_small(rare), "term").select("row", "phrase_id", "rank", (F.col("position") - F.col("offset")).alias("start"))
    first = shifted.where("rank = 1").select(
        "row", "phrase_id", "start", F.explode(F.sequence(F.col("start") - slack, F.col("start") + slack)).alias("there")
    )
    second = shifted.where("rank = 2").select("row", "phrase_id", F.col("start").alias("there"))
    return first.join(second, ["row", "phrase_id", "there"]).select("row", "phrase_id", "start", (F.col("there") - F.col("start")).alias("shift"))


def _covered(spans: Column) -> Column:
    """Number of positions that sorted spans (start, stop) cover together."""
    begin = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(0).alias("upto"))
    return F.aggregate(
        spans,
        begin,
        lambda a, x: F.struct(
            (a["covered"] + F.greatest(x["stop"] - F.greatest(x["start"], a["upto"]), F.lit(0))).alias("covered"),
            F.greatest(x["stop"], a["upto"]).alias("upto"),
        ),
        lambda a: a["covered"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_share: float = 0.05) -> DataFrame:
    """Judge every document: words, words inside benchmark phrases, and the items found.

    Returns ``doc_id, text_key, n_words, n_hit, items, contaminated``; a document is
    contaminated if at least ``least_share`` of its words, and one at least, lie in a phrase.
    """
    wanted = phrases(benchmark, window)
    stored = index_documents(docs)
    rare = rarest_terms(stored, wanted)
    matches = materialize(exact_matches(postings(stored, rare, window), rare, wanted), "phrase-matches")
    spans = matches.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("stop")))).alias("spans")
    )
    items = matches.select("row", F.explode("items").alias("item")).groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items"))
    judged = stored.drop("words").join(spans.join(items, "row"), "row", "left")
    hit = F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long")
    return judged.select(
        "doc_id", "text_key", "n_words", hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    bad = contamination(docs, benchmark, **options).where("contaminated").select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(bad["doc_id"]) & (F.xxhash64(docs["text"]) == bad["text_key"])
    return docs.join(bad, same, "left_anti")
