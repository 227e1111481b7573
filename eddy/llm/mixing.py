"""Mix document sources to target weights.

Each source's documents are dealt by hash into blocks. The mix takes whole
blocks in a random order until a source's target is met (sources whose
target exceeds their size repeat blocks), and cuts only the last block, at a
document. A splitting tree then divides the sources' block quotas among the
output shards: every node draws its left half's share from a multivariate
hypergeometric distribution, so each shard is a fair sample of the mix and
the totals stay exact. Randomness comes from hashes of ids and a seed, so
reruns give the same mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.common import stored, unused
from eddy.sources.tables import read_table

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, limit: float) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code point order, null last, take the weights in turn and
    share ``share`` times the total size by them. No target exceeds ``limit``
    times its source's size; what is above goes to the others by weight.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_i") % len(weights) + 1).cast("int"))
    # Sources fill up in order of room per weight. One is full if the level
    # that the sources before it leave, once they are full, reaches its room.
    return (
        sizes.withColumn("_i", F.expr("row_number() over (order by source nulls last) - 1"))
        .withColumn("_w", weight.cast("double")).withColumn("_room", limit * F.col("source_size"))
        .withColumn("_n", F.expr("row_number() over (order by _room / _w, _i)"))
        .withColumn("_level", F.expr(f"""({share} * sum(source_size) over () - (sum(_room) over (order by _n) - _room))
                                         / (sum(_w) over () - (sum(_w) over (order by _n) - _w))"""))
        .withColumn("_full", F.expr("_room / _w <= _level"))
        .withColumn("_final", F.expr("min(case when not _full then struct(_n, _level) end) over ()"))
        .withColumn("target", F.expr("case when _full then _room else _w * _final._level end"))
        .select(*sizes.columns, F.col("_i").alias("source_index"), "target")
    )


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide each source's number of blocks among ``shards``: rows of source_index, shard and n.

    ``quotas`` has one row per source (source_index from 0 without gaps, n).
    A node visits its blocks one by one and puts each on the left with the
    chance that fills the left half exactly.
    """
    tree = quotas.agg(F.expr("transform(array_sort(collect_list(struct(source_index, n))), x -> x.n)").alias("n")).selectExpr(
        "0 as first", f"{shards} as last", "n")
    for _ in range((shards - 1).bit_length()):
        tree = (
            tree.withColumn("middle", F.expr("first + (last - first) div 2"))
            .withColumn("blocks", F.expr("aggregate(n, 0L, (a, x) -> a + x)"))
            .withColumn("draw", F.expr(f"""
                aggregate(n,
                  named_struct('left', cast(array() as array<bigint>), 'free', blocks * (middle - first) div (last - first), 'rest', blocks),
                  (s, k) -> aggregate(
                    if(k > 0, sequence(1L, k), cast(array() as array<bigint>)),
                    named_struct('got', 0L, 'free', s.free, 'rest', s.rest),
                    (t, j) -> if(pmod(xxhash64({seed}, first, last, t.rest), 1000000007) / 1000000007D * t.rest < t.free,
                                 named_struct('got', t.got + 1, 'free', t.free - 1, 'rest', t.rest - 1),
                                 named_struct('got', t.got, 'free', t.free, 'rest', t.rest - 1)),
                    t -> named_struct('left', concat(s.left, array(t.got)), 'free', t.free, 'rest', t.rest)))"""))
            .selectExpr("""inline(if(last - first = 1, array(named_struct('first', first, 'last', last, 'n', n)), array(
                named_struct('first', first, 'last', middle, 'n', draw.left),
                named_struct('first', middle, 'last', last, 'n', zip_with(n, draw.left, (a, b) -> a - b)))))""")
        )
    return tree.selectExpr("first as shard", "posexplode(n) as (source_index, n)")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, limit: float = 2.0,
        block_docs: int = 256, shard_words: int = 4_000_000, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """Per document: its size in words, its source's size and target, and what the mix takes.

    ``taken`` counts words, repeats included; ``shards`` names the output
    shard of each copy taken (empty: the document is left out). A null text
    has no words. Rows that repeat a doc_id count as documents of their own
    and share one decision, unless ``key`` names a column of whole numbers
    that tells all rows apart; the result then has that column too.
    """
    sized = stored(docs.select(F.col("doc_id").cast("long"), F.col(key).cast("long").alias("_key"), F.xxhash64("doc_id", "text").alias("_mark"), F.col("source").cast("string"), F.coalesce(
        F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size")), "document-sizes")
    sources = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs")), weights, share, limit),
        "source-targets")
    words = sources.agg(F.sum("target")).first()[0] or 0
    dealt = (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop("source")
        .withColumn("_block", F.expr(f"pmod(xxhash64({seed}, _mark), ceil(_docs / {block_docs}))"))
    )
    # What a source needs beyond whole repeats of itself comes from its first
    # blocks in a random order; only the last of them is taken in part.
    blocks = stored(
        dealt.groupBy("source_index", "_block", "source_size", "target").agg(F.sum("size").alias("_words"))
        .withColumn("_times", F.expr("if(source_size = 0, 0, cast(floor(target / source_size) as int))"))
        .withColumn("_before", F.expr(
            f"sum(_words) over (partition by source_index order by xxhash64({seed}, _block), _block) - _words"))
        .withColumn("_extra", F.expr("greatest(0, least(_words, cast(round(target) as long) - _times * source_size - _before))"))
        .selectExpr("source_index", "_block", "_times", "_extra", "_words", "_times + if(_extra > 0, 1, 0) as _copies"), "source-blocks")
    quotas = blocks.groupBy("source_index").agg(F.sum("_copies").cast("long").alias("n"))
    shares = split_quotas(quotas, max(1, round(words / shard_words)), seed)
    # The n-th block drawn from a source goes to the shard whose share covers n.
    places = (
        shares.withColumn("_end", F.expr("sum(n) over (partition by source_index order by shard)"))
        .where("n > 0").selectExpr("source_index", "shard", "explode(sequence(_end - n + 1, _end)) as _nth")
    )
    drawn = (
        blocks.where("_copies > 0").selectExpr("source_index", "_block", "explode(sequence(1, _copies)) as _copy")
        .withColumn("_nth", F.expr(
            f"cast(row_number() over (partition by source_index order by _copy, xxhash64({seed} + 1, _block), _block) as long)"))
        .join(places, ["source_index", "_nth"]).groupBy("source_index", "_block")
        .agg(F.expr("transform(array_sort(collect_list(struct(_copy, shard))), x -> x.shard)").alias("_shards"))
    )
    # The block taken in part gives its longest documents that still fit.
    parts = (
        dealt.join(blocks.where("0 < _extra and _extra < _words"), ["source_index", "_block"])
        .groupBy("source_index", "_block", "_extra").agg(F.collect_list(F.struct("size", "doc_id", "_key")).alias("_docs"))
        .selectExpr("source_index", "_block", """aggregate(sort_array(_docs, false),
            named_struct('rest', _extra, 'ids', cast(array() as array<bigint>)),
            (s, x) -> if(x.size between 1 and s.rest,
                         named_struct('rest', s.rest - x.size, 'ids', concat(s.ids, array(x._key))), s),
            s -> s.ids) as _ids""")
    )
    chosen = blocks.join(drawn, ["source_index", "_block"], "left").join(parts, ["source_index", "_block"], "left")
    return (
        dealt.join(chosen, ["source_index", "_block"])
        .withColumn("_n", F.expr("""_times + case when _extra <= 0 then 0 when _extra >= _words then 1
                                     when array_contains(_ids, _key) then 1 else 0 end"""))
        .selectExpr(*([] if key == "doc_id" else [f"_key as `{key}`"]), "doc_id", "size", "source_size", "target", "size * _n as taken",
                    "if(_n > 0, slice(_shards, 1, _n), cast(array() as array<int>)) as shards")
    )


def mixed_documents(docs: DataFrame, mixture: DataFrame, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """The mix itself: the columns of ``docs`` once per copy taken, shuffled within each shard.

    ``key`` must tell all rows apart, and be the one that the mixture was made with.
    """
    row, copy, shard = unused(docs, "_key", "_copy", "_shard")
    copies = mixture.select(F.col(key).alias(row), F.posexplode("shards").alias(copy, shard))
    return (docs.join(copies, docs[key] == copies[row]).select(*(docs[c] for c in docs.columns), row, copy, shard)
            .repartition(shard, F.expr(f"pmod(xxhash64({row}, {copy}), 16)"))
            .sortWithinPartitions(shard, F.xxhash64(F.lit(seed), row, copy)).drop(row, copy, shard))


def mixed(docs: DataFrame) -> DataFrame:
    """Mix documents whose doc_id may be missing or repeated: every row counts by itself."""
    row, = unused(docs, "_row")
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    return mixed_documents(keyed, mix(keyed, key=row), key=row).drop(row)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: sources weigh 5, 2 and 1 in turn and share one and a half times the corpus."""
    docs = read_table(spark, root, "documents")
    row, = unused(docs, "_row")
    return mix(docs.withColumn(row, F.monotonically_increasing_id()), key=row).drop(row)
