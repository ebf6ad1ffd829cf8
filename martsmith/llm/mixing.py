"""Interleave document sources so that every stretch of a training run follows target weights.

Each source is a queue of equal blocks of text.  A source with weight ``w`` may
start its ``k``-th block no earlier than slot ``(k-1)/w`` and must have it
placed by slot ``k/w`` (the windows of proportionate-fair scheduling).  Giving
each slot to the released block with the earliest deadline meets all of them,
so after any slot every source is less than one block away from its share.

The schedule is worked out in periods that do not wait for each other.  How many
blocks each source has at the start of a period follows from its exact
cumulative weight, up to one block.  Who is that block ahead is settled by a
trial run of the period before, which begins with the earliest deadlines ahead;
a state that such a run reaches can be both reached and continued in time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS = 20_000
PERIOD_SLOTS = 1_000
#: Weights are whole numbers with this sum.
WHOLE = 10**13
#: Slots are scheduled until the sources that still have text hold less than this part of the weight.
LEAST_FILLED = 1 / 8
TEMPERING = 0.7
BUCKETS = 512


def text_volume(text: Column) -> Column:
    """Code points of a text, at least 1 so that empty documents keep a place."""
    return F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1)).cast("long")


def _key(source: Column) -> Column:
    """A source's name as a join key that is never null; a null source differs from all names."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _source_weights(volumes: DataFrame, weights: dict[str, float] | None, tempering: float,
                    period: int, block: int) -> DataFrame:
    """One row per source: its number and weight, how long all sources last, and the number of periods and sources."""
    everyone = Window.partitionBy(F.lit(0))
    if weights is None:
        wanted = F.pow(F.col("_total").cast("double"), F.lit(tempering))
    else:
        wanted = F.lit(0.0)
        for name, weight in weights.items():
            wanted = F.when(F.col("_source") == _key(F.lit(name)), F.lit(float(weight))).otherwise(wanted)
    shares = (
        volumes.withColumn("_wanted", wanted)
        .withColumn("_sources", F.count(F.lit(1)).over(everyone))
        .withColumn("_sum", F.sum("_wanted").over(everyone))
        .withColumn("_weight", F.floor(WHOLE * F.when(F.col("_sum") > 0, F.col("_wanted") / F.col("_sum"))
                                       .otherwise(1 / F.col("_sources"))))
        .withColumn("_number", F.row_number().over(everyone.orderBy(F.desc("_weight"), "_source")) - 1)
        # The largest source takes what rounding leaves.
        .withColumn("_weight", F.col("_weight") + F.when(
            F.col("_number") == 0, WHOLE - F.sum("_weight").over(everyone)).otherwise(0))
        .withColumn("_blocks", F.expr(f"(_total - 1) div {block} + 1"))
        .withColumn("_end", F.when(F.col("_weight") > 0, _ideal_slot(F.col("_blocks"))))
    )
    left = F.sum("_weight").over(everyone.orderBy(F.desc_nulls_last("_end")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow))
    return (
        shares.withColumn("_left", left)
        .withColumn("_full_until", F.min(F.when(F.col("_weight") > 0, _ideal_slot(F.col("_blocks") - 1))).over(everyone))
        .withColumn("_last", F.max(F.when(F.col("_left") >= LEAST_FILLED * WHOLE, F.col("_end"))).over(everyone))
        .withColumn("_periods", F.expr(f"_last div {period} + 1"))
        .select("_source", "_number", "_weight", "_full_until", "_periods", "_sources")
    )


def _ideal_slot(block: Column) -> Column:
    """The slot before which a source's weight gives it no more than ``block`` blocks."""
    return F.floor(block.cast("decimal(18,0)") * F.lit(WHOLE).cast("decimal(14,0)")
                   / F.col("_weight").cast("decimal(14,0)")).cast("long")


def _job(done: str, of: str, until: str) -> str:
    """A source's next block in a period: its deadline and release, after ``done`` blocks of at most ``until``."""
    return f"""named_struct(
        'deadline', (({done} + 1) * {WHOLE} - {of}.rest + {of}.weight - 1) div {of}.weight, 's', {of}.s,
        'release', ({done} * {WHOLE} - {of}.rest) div {of}.weight, 'done', {done}, 'until', {until},
        'rest', {of}.rest, 'weight', {of}.weight, 'base', {of}.base)"""


def _deal(jobs: str, period: int) -> Column:
    """Give each slot of a period to the released block with the earliest deadline."""
    return F.expr(f"""
        aggregate(
          sequence(0, {period - 1}),
          named_struct('jobs', {jobs}, 'dealt', cast(array() as array<struct<s:int,block:bigint>>)),
          (state, slot) -> transform(
            array(array_min(filter(state.jobs, j -> j.release <= slot and j.done < j.until))),
            pick -> named_struct(
              'jobs', transform(state.jobs, j -> if(j.s = pick.s, {_job("(j.done + 1)", "j", "j.until")}, j)),
              'dealt', concat(state.dealt, array(named_struct('s', pick.s, 'block', pick.base + pick.done)))))[0])""")


def _schedule(sources: DataFrame, period: int) -> DataFrame:
    """The slot of every block of the scheduled periods: (``_number``, ``_block``, ``_slot``)."""
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = sources.filter("_weight > 0").groupBy().agg(
        F.array_sort(F.collect_list(F.struct("_number", "_weight"))).alias("_all"), F.max("_periods").alias("_periods"))
    # What each source is due at the start of a period: whole blocks, and the rest of one.
    due = f"cast(_period * {period} as decimal(19,0)) * cast(x._weight as decimal(14,0))"
    whole = f"cast({WHOLE} as decimal(14,0))"
    start = F.expr(f"""transform(_all, x -> named_struct(
        's', x._number, 'weight', x._weight, 'base', {due} div {whole}, 'rest', cast({due} % {whole} as bigint)))""")
    first = F.expr(f"""slice(
        array_sort(transform(filter(_due, x -> x.rest > 0), x -> {_job("0L", "x", "0L")})),
        1, cast(aggregate(_due, 0L, (n, x) -> n + x.rest) div {WHOLE} as int)).s""")
    trial = f"transform(_due, x -> {_job('if(array_contains(_first, x.s), 1L, 0L)', 'x', f'{period + 2}L')})"
    reached = (
        table.filter("_periods > 0").select("_all", F.explode(F.expr("sequence(0L, _periods - 1)")).alias("_period"))
        .repartition(tasks, "_period")
        .withColumn("_due", start).withColumn("_first", first)
        .withColumn("_after", F.transform(_deal(trial, period)["jobs"], lambda j: j["base"] + j["done"]))
    )
    none = F.lit(None).cast("array<bigint>")
    ends = reached.select("_all", F.explode(F.array(
        F.struct(F.col("_period"), none.alias("_from"), F.col("_after").alias("_to")),
        F.struct((F.col("_period") + 1).alias("_period"), F.col("_after").alias("_from"), none.alias("_to")))).alias("_e"))
    periods = (
        ends.select("_all", "_e.*").repartition(tasks, "_period")
        .groupBy("_period").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("_all", "_from", "_to")])
        .filter("_to is not null").withColumn("_due", start)
        .withColumn("_from", F.coalesce("_from", F.transform("_due", lambda x: F.lit(0).cast("long"))))
    )
    jobs = f"transform(_due, (x, i) -> {_job('(_from[i] - x.base)', 'x', '(_to[i] - x.base)')})"
    return (
        periods.select("_period", F.posexplode(_deal(jobs, period)["dealt"]).alias("_place", "_one"))
        .select(F.col("_one.s").alias("_number"), F.col("_one.block").alias("_block"),
                (F.col("_period") * period + F.col("_place")).alias("_slot"))
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *,
                source: str = "source", doc_id: str = "doc_id", text: str = "text",
                block_chars: int = BLOCK_CHARS, period: int = PERIOD_SLOTS,
                tempering: float = TEMPERING, buckets: int = BUCKETS) -> DataFrame:
    """Add ``mix_slot``, ``mix_offset`` and ``mix_complete`` to every document.

    Reading documents by (``mix_slot``, ``mix_offset``) gives the mixed order.
    ``weights`` maps sources to target weights of text volume; without it a
    source weighs its volume to the power ``tempering``, which lifts small
    sources.  Documents of a source are shuffled by a hash of their id.
    ``mix_complete`` is true as long as every source with a weight still has
    text; later slots keep the ratio of the sources that are left, and some stay
    empty.  ``period`` is the number of slots that are scheduled together.

    No document is dropped or repeated.  A null source is a source of its own;
    sources without a weight come when most others have run out; null and empty
    texts count as one character; equal rows follow each other.  A document
    longer than a block uses up the following blocks of its source too.
    Columns of ``docs`` that have the names of added ones are replaced.
    """
    added = ("mix_slot", "mix_offset", "mix_complete")
    docs = docs.drop(*added)
    kept = docs.columns
    key = F.xxhash64(F.col(doc_id))
    rows = docs.select(
        "*", _key(F.col(source)).alias("_source"), text_volume(F.col(text)).alias("_volume"),
        key.alias("_shuffle"), F.pmod(key, F.lit(buckets)).cast("int").alias("_bucket"))
    # A hot source is spread over buckets; running totals of buckets join them up again.
    totals = rows.groupBy("_source", "_bucket").agg(F.sum("_volume").alias("_bucket_total"))
    before = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_source", "_bucket",
                           F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)).alias("_bucket_start"))
    volumes = totals.groupBy("_source").agg(F.sum("_bucket_total").alias("_total"))
    sources = _source_weights(volumes, weights, tempering, period, block_chars)
    schedule = _schedule(sources, period)

    within = (Window.partitionBy("_source", "_bucket").orderBy("_shuffle", doc_id)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = (
        rows.withColumn("_upto", F.sum("_volume").over(within))
        .join(starts, ["_source", "_bucket"])
        .withColumn("_start", F.col("_bucket_start") + F.col("_upto") - F.col("_volume"))
        .withColumn("_block", F.expr(f"_start div {block_chars}"))
        .join(F.broadcast(sources), "_source")
        .join(schedule, ["_number", "_block"], "left")
    )
    # Blocks after the scheduled periods go by the time at which their weight makes them due.
    scheduled = F.col("_periods") * period
    due = F.when(F.col("_weight") > 0, _ideal_slot(F.col("_block"))).otherwise(scheduled + F.col("_block") * F.col("_sources"))
    slot = F.coalesce("_slot", scheduled + due * F.col("_sources") + F.col("_number"))
    return placed.select(
        *[F.col(f"`{c}`") for c in kept], slot.alias("mix_slot"),
        (F.col("_start") % block_chars).alias("mix_offset"),
        (slot < F.col("_full_until")).alias("mix_complete"))
