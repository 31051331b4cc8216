"""Mixing sources to target weights by iterative proportional fitting.

Words are counted per cell of source, language and topic.  The cells' weights
are raked: scaled in turn so that the weights per source, per language and per
topic meet their targets, until all hold together.  The scarcest cell then sets
how many words can be kept: as many as it has for its weight.  So no cell is
asked for more than its supply, and all words are kept where the mixture fits
already.  A cell's share of its words is the probability with which its documents
are kept, drawn by a hash of their ids: in expectation the kept words have the
target mixture.

Documents of scarce cells may also be taken several times (``most_copies``).  Then
scarce text needn't hold back the rest, and the default targets lift rare values fully.

Values that a target names but no document has can't be met.  Every result carries
the target and the reached share of its source, language and topic, and
``reached_shares`` lists them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from raincab.sources.stages import join_path, new_run_dir, write_parquet

MARGINALS = ("source", "lang", "topic")
EVENNESS = 0.8
MOST_LIFT = 1.05  # without copies, no value's default target is above its present share by more than this factor
TOLERANCE = 1e-5
MOST_SWEEPS = 100


def text_form(text: Column) -> Column:
    """Topic for tables that carry none: what kind of piece the text is, by its length and layout."""
    size = F.coalesce(F.length(text), F.lit(0))
    bars = size - F.coalesce(F.length(F.replace(text, F.lit(" | "), F.lit("  "))), F.lit(0))
    return (
        F.when(bars * 30 > size, "table")
        .when(size < 500, "note")
        .when(size < 5000, "article")
        .otherwise("long read")
    )


def _cell_columns(docs: DataFrame) -> list[Column]:
    """Source, language and topic; a missing value is a category of its own, the empty one."""
    topic = F.col("topic").cast("string") if "topic" in docs.columns else text_form(F.col("text"))
    known = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}
    return [F.coalesce(c.cast("string"), F.lit("")).alias(f"_{m}") for m, c in known.items()]


def default_targets(cells: DataFrame, marginal: str, evenness: float = EVENNESS, most_lift: float = MOST_LIFT) -> DataFrame:
    """(value, share): the present word shares of a marginal, with the frequent values cut back a little.

    Shares are raised to ``evenness``, which lifts the rare values, but none by
    more than ``most_lift``: a value with few words can't hold back all others.  The
    frequent values give up only what the rare ones gain.
    """
    sums = cells.groupBy(F.col(f"_{marginal}").alias("value")).agg(F.sum("words").cast("double").alias("w"))
    everything = Window.partitionBy(F.lit(1))
    has = F.col("w") / F.sum("w").over(everything)
    even = F.pow("w", F.lit(evenness)) / F.sum(F.pow("w", F.lit(evenness))).over(everything)
    shares = sums.select("value", has.alias("has"), (even - has).alias("wish"))
    gain = F.when(F.col("wish") > 0, F.least("wish", F.col("has") * (most_lift - 1))).otherwise(0.0)
    cut = F.greatest(-F.col("wish"), F.lit(0.0))
    paid = F.coalesce(F.try_divide(F.sum(gain).over(everything), F.sum(cut).over(everything)), F.lit(0.0))
    return shares.select("value", (F.col("has") + gain - cut * paid).alias("share"))


def rake(spark: SparkSession, cells: DataFrame, targets: dict[str, DataFrame], kept_words: float = 1.0, most_copies: int = 1) -> DataFrame:
    """Add ``weight`` to the cells: the words to keep of each, fitted to the target shares of every marginal.

    ``kept_words`` is the largest share of all words to keep, and no cell gives more than
    ``most_copies`` times its words.  Values without a
    target keep no weight.  Each sweep over the marginals is stored; they end when
    no weight changes any more.
    """
    folder = new_run_dir(spark, "raking")
    fitted = cells.withColumn("total", F.sum("words").over(Window.partitionBy(F.lit(1))))
    for m in MARGINALS:
        wanted = targets[m].select(F.col("value").alias(f"_{m}"), F.col("share").alias(f"want_{m}"))
        fitted = fitted.join(wanted, f"_{m}", "left").fillna(0.0, [f"want_{m}"])
    fitted = fitted.withColumn("weight", F.col("words").cast("double"))
    for sweep in range(MOST_SWEEPS):
        fitted = fitted.withColumn("before", F.col("weight"))
        for m in MARGINALS:
            now = F.sum("weight").over(Window.partitionBy(f"_{m}"))
            scaled = F.col("weight") * F.col(f"want_{m}") * F.col("total") / now
            fitted = fitted.withColumn("weight", F.when(now > 0, scaled).otherwise(0.0))
        fitted = write_parquet(fitted, join_path(folder, f"sweep={sweep}"))
        change = F.max(F.abs(F.col("weight") - F.col("before")) / F.col("before"))
        if (fitted.filter("before > 0").agg(change).first()[0] or 0.0) < TOLERANCE:
            break
        fitted = fitted.drop("before")
    scarcest = fitted.filter("weight > 0").agg(F.min(F.col("words") / F.col("weight"))).first()[0] or 0.0
    total_weight = F.sum("weight").over(Window.partitionBy(F.lit(1)))
    kept = F.least(F.lit(scarcest * most_copies), F.lit(kept_words) * F.col("total") / total_weight)
    weight = F.when(F.col("weight") > 0, F.least(F.col("weight") * kept, F.col("words") * most_copies)).otherwise(0.0)
    return fitted.select(*[f"_{m}" for m in MARGINALS], "words", weight.alias("weight"))


def reached_shares(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """(marginal, value, target, reached) of the raked cells; values that only one side has count 0 on the other."""
    found = None
    for m in MARGINALS:
        sums = cells.groupBy(F.col(f"_{m}").alias("value")).agg(F.sum("weight").alias("w"))
        reached = F.coalesce(F.col("w") / F.sum("w").over(Window.partitionBy(F.lit(1))), F.lit(0.0))
        both = sums.withColumn("reached", reached).join(targets[m], "value", "full")
        rows = both.select(F.lit(m).alias("marginal"), "value", F.col("share").alias("target"), "reached").fillna(0.0)
        found = rows if found is None else found.unionByName(rows)
    return found


def sampling_rates(
    spark: SparkSession, docs: DataFrame, targets: dict[str, DataFrame] | None = None, most_copies: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Per cell how often its documents are taken on average (``_rate``), and the target and reached shares."""
    folder = new_run_dir(spark, "mixing")
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    cells = docs.select(*_cell_columns(docs), (words + 1).alias("words")).groupBy(*[f"_{m}" for m in MARGINALS])
    cells = write_parquet(cells.agg(F.sum("words").alias("words")), join_path(folder, "cells"))
    lift = max(MOST_LIFT, most_copies)
    targets = {m: default_targets(cells, m, most_lift=lift) for m in MARGINALS} | (targets or {})
    raked = rake(spark, cells, targets, most_copies=most_copies).withColumn("_rate", F.col("weight") / F.col("words"))
    raked = write_parquet(raked, join_path(folder, "rates"))
    shares = write_parquet(reached_shares(raked, targets), join_path(folder, "shares"))
    return raked.drop("words", "weight"), shares


def _drawn(doc_id: Column, seed: int) -> Column:
    """An even draw from [0, 1) that is fixed by id and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 30)) / F.lit(float(1 << 30))


def mixture(
    spark: SparkSession, docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 5, most_copies: int = 1
) -> DataFrame:
    """One row per document: doc_id, source, lang, topic, probability, kept, copies, and the target and reached share of each.

    ``targets`` gives (value, share) tables by marginal; those left out are
    the present shares made a little more even.  Missing sources, languages and
    topics are values of their own.  Every document counts one word besides those of
    its text, so empty texts can be drawn too.  Rows with equal ids are kept or
    dropped together, and an empty table gives an empty result.  ``copies`` says how
    often a document is taken, ``most_copies`` times at most.
    """
    rates, shares = sampling_rates(spark, docs, targets, most_copies)
    for m in MARGINALS:
        own = shares.filter(F.col("marginal") == m)
        own = own.select(F.col("value").alias(f"_{m}"), F.col("target").alias(f"{m}_target"), F.col("reached").alias(f"{m}_reached"))
        rates = rates.join(own, f"_{m}")
    keys = [f"_{m}" for m in MARGINALS]
    rows = docs.select("doc_id", *_cell_columns(docs)).join(rates, keys)
    whole = F.floor("_rate")
    copies = (whole + (_drawn(F.col("doc_id"), seed) < F.col("_rate") - whole).cast("int")).cast("int")
    return rows.select(
        "doc_id",
        *[F.col(k).alias(m) for k, m in zip(keys, MARGINALS)],
        F.least("_rate", F.lit(1.0)).alias("probability"),
        (copies > 0).alias("kept"),
        copies.alias("copies"),
        *[f"{m}_{side}" for m in MARGINALS for side in ("target", "reached")],
    )


def draw_mixture(
    spark: SparkSession, docs: DataFrame, targets: dict[str, DataFrame] | None = None, seed: int = 5
) -> DataFrame:
    """The documents drawn for the mixture, with all their columns, whatever these are called."""
    rates, _ = sampling_rates(spark, docs, targets)
    keys = [f"_{m}" for m in MARGINALS]
    tagged = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), *_cell_columns(docs)).join(rates, keys)
    return tagged.filter(_drawn(F.col("_doc.doc_id"), seed) < F.col("_rate")).select("_doc.*")
