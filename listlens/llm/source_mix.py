"""Mix sources to target weights under a token budget.

Sources form a tree, for example domain, language, source.  The budget is shared out from the root by weight.  A node that
can't use its share leaves the rest to its siblings; since a parent never gets more than its children can use together,
only what all siblings together lack goes to the parent's siblings.

Each leaf then takes the tokens of its documents in a seeded random order until its budget is used; the document in which it
ends is cut there.  A leaf with a larger budget than tokens repeats its documents in further epochs.  The order is that of a
hash, so a leaf's choice is just a limit on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.llm.shared import stored, table

SLICES = 4_096  # of each leaf's order; only the slice in which the budget ends is sorted
BROADCAST_LEAVES = 1_000_000
BLANK = r"\x20\x09-\x0D"


def _share_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``budget`` to children with weight and capacity, from the ``above`` of their parent."""
    family = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), *(c for c in children.columns if c.startswith("level_")))
    before = F.coalesce(F.sum("capacity").over(family.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(family.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rate = F.max("rate").over(Window.partitionBy(*parent))  # tokens for each unit of weight, once small nodes are full
    return children.withColumn("rate", (F.col("above") - before) / weights).withColumn(
        "budget", F.greatest(F.lit(0.0), F.least("capacity", rate * F.col("weight")))).drop("rate", "above")


def leaf_budgets(leaves: DataFrame, levels: int, weights: list[dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """Leaves (level_0, level_1, ..., tokens) with the tokens that each may use; a value without a weight has weight 1."""
    names = [f"level_{i}" for i in range(levels)]
    nodes = None
    for depth in range(1, levels + 1):
        own = leaves.groupBy(*names[:depth]).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
        given = F.create_map(*(F.lit(x) for pair in weights[depth - 1].items() for x in pair)) if weights[depth - 1] else None
        own = own.withColumn("weight", F.lit(1.0) if given is None else F.coalesce(F.try_element_at(given, F.col(names[depth - 1])).cast("double"), F.lit(1.0)))
        own = own.where("weight > 0 and capacity > 0")
        if nodes is None:
            own = own.withColumn("above", F.lit(float(budget)))
        else:
            own = own.join(nodes.select(*names[: depth - 1], F.col("budget").alias("above")), names[: depth - 1])
        nodes = _share_out(own, names[: depth - 1])
    return nodes.select(*names, F.floor(F.col("budget") + 1e-6).alias("budget"))


def mix_sources(documents: DataFrame, levels: list, weights: list[dict[str, float]], share: float = 0.5, max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """The rows of ``documents`` to train on, with a column ``epoch`` (from 0).

    levels: an expression for each level of the tree; weights: for each level, weights by value (as text).  The budget is
    ``share`` of all tokens, which are words here.  A leaf takes its documents in order; the text of the one in which its
    budget ends is cut behind the last word that fits, and rows equal in doc_id and text share these words evenly.  NULL and
    empty values are one node; NULL and blank texts hold no tokens and are taken if their turn comes.  A column named
    ``epoch`` is replaced; all others are returned, whatever their names.
    """
    names = [f"level_{i}" for i in range(len(levels))]
    columns = [c for c in documents.columns if c != "epoch"]
    words = F.coalesce(F.regexp_count("text", F.lit(f"[^{BLANK}]+")), F.lit(0)).cast("long")
    placed = documents.select(F.struct(*columns).alias("row"), F.xxhash64("doc_id", "text").alias("own"), words.alias("tokens"),
                              *(F.coalesce(e.cast("string"), F.lit("")).alias(n) for n, e in zip(names, levels)))
    draw = F.xxhash64(F.lit(seed), "epochs", "own")
    sizes = stored(placed.drop("row"), "sizes")
    leaves = stored(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, len(levels), weights, total * share, max_epochs).join(leaves, names)
    plan = stored(budgets.select(*names, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("epochs"),
                                 (F.col("budget") % F.col("tokens")).alias("rest")), "plan")
    if plan.count() <= BROADCAST_LEAVES:
        plan = F.broadcast(plan)

    drawn = sizes.join(plan, names).where("rest > 0").withColumn("draw", draw)
    order = stored(drawn.groupBy(*names, "draw").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest")).withColumn(
        "slice", F.floor(F.col("draw") / (2.0**64 / SLICES))), "order")
    sums = order.groupBy(*names, "slice").agg(F.sum("tokens").alias("here"), F.first("rest").alias("rest"))
    upto = F.sum("here").over(Window.partitionBy(*names).orderBy("slice"))
    last = sums.withColumn("upto", upto).where("upto > rest").groupBy(*names).agg(
        F.min_by(F.struct("slice", (F.col("upto") - F.col("here")).alias("before")), "slice").alias("last"))
    inside = order.join(last.select(*names, "last.*"), [*names, "slice"]).withColumn(
        "upto", F.col("before") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("draw")))
    crossing = inside.where("upto > rest").groupBy(*names).agg(
        F.min(F.struct("draw", (F.col("rest") - F.col("upto") + F.col("tokens")).alias("left"), F.col("tokens").alias("shared"))).alias("end"))
    limits = stored(plan.join(crossing, names, "left").select(*names, "epochs", "end.*"), "limits").withColumnRenamed("draw", "end")
    if limits.count() <= BROADCAST_LEAVES:
        limits = F.broadcast(limits)
    taken = placed.join(limits, names).withColumn("draw", draw)
    fitting = F.when(F.col("draw") < F.col("end"), F.col("tokens")).when(
        F.col("draw") == F.col("end"), F.floor(F.col("left") * F.col("tokens") / F.col("shared")))
    some = F.when((F.col("draw") < F.col("end")) | (fitting > 0), F.array(F.struct(F.col("epochs").alias("epoch"), fitting.alias("words"))))
    whole = F.expr("transform(sequence(0, epochs - 1), e -> struct(e AS epoch, tokens AS words))")
    nothing = F.array().cast("array<struct<epoch:int,words:long>>")
    parts = F.concat(F.when(F.col("epochs") > 0, whole).otherwise(nothing), F.coalesce(some, nothing))
    taken = taken.select("row", "tokens", F.inline(parts))
    cut = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(f"[{BLANK}]*[^{BLANK}]+"), F.lit(0)), 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") < F.col("tokens"), cut).otherwise(F.col("row.text")).alias("text")
    return taken.select(*(text if c == "text" else F.col("row").getField(c).alias(c) for c in columns), "epoch")


#: Long texts count twice as much as short ones, and English as much as three other languages.
FORMS, LANGUAGES = {"long": 2.0, "short": 1.0}, {"en": 3.0}


def form_language_source() -> list:
    """The tree's levels for the documents table: long or short text, language, source."""
    return [F.when(F.length("text") >= 2_000, "long").otherwise("short"), F.col("lang"), F.col("source")]


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the corpus by tokens, mixed by text form, language and source; small sources repeat up to three times."""
    mixed = mix_sources(table(spark, data_dir, "documents"), form_language_source(), [FORMS, LANGUAGES, {}], max_epochs=3)
    return mixed.select("doc_id", "lang", "source", "epoch")
