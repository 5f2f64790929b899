"""Spark helpers shared by the corpus operators: stored intermediate tables,
size-checked broadcasts, gap-free numbering and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from pricepanel.sources.workspace import new_run_dir

# A broadcast side may take this much memory, with what each of its rows costs once hashed.
BROADCAST_BYTES = 96 << 20
HASHED_ROW_BYTES = 64
# Text or vectors that a task hands to Python at once.
BATCH_BYTES = 1 << 20
# Rows that one task orders when positions are dealt out.
ROWS_PER_RUN = 20_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs only its tasks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed(docs: DataFrame, **keys: Column) -> DataFrame:
    """``docs`` as one column ``row`` beside further ones, so that no names can clash.

    ``select("row.*")`` gives the rows back.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[k.alias(n) for n, k in keys.items()])


def limit_batches(df: DataFrame) -> None:
    """Bounds the session's Arrow batches by bytes, as rows of text differ so much in size.

    Spark's default is 64 MB, which each running task may hold several times. The
    setting stays, since results are computed later; one made by the user is left alone.
    """
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key).rstrip("b") == str(64 << 20):
        conf.set(key, str(BATCH_BYTES))


def _bytes(value: Column, kind: T.DataType) -> Column:
    """What a value takes in memory; null takes nothing."""
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    if isinstance(kind, T.ArrayType):
        parts = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + _bytes(x, kind.elementType))
        fixed = not isinstance(kind.elementType, (T.StringType, T.BinaryType, T.ArrayType, T.StructType))
        return F.coalesce(F.array_size(value).cast("long") * 8 if fixed else parts, F.lit(0).cast("long"))
    if isinstance(kind, T.StructType):
        return sum((_bytes(value[f.name], f.dataType) for f in kind), F.lit(8).cast("long"))
    return F.lit(8).cast("long")


def size_in_memory(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take once hashed for a join."""
    row = sum((_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema), F.lit(HASHED_ROW_BYTES).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def small_side(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for broadcast if its rows are small enough together, else unchanged.

    Unmarked, the join shuffles both sides and splits skewed keys by itself.
    ``df`` should be a stored table, so that measuring is cheap.
    """
    return F.broadcast(df) if size_in_memory(df) <= max_bytes else df


def numbered(df: DataFrame, name: str, group: list[str], run: Column, order: list[Column]) -> DataFrame:
    """``df`` with a position ``name`` counted from 0 without gaps in each ``group``.

    Rows are ordered by ``run`` (an integer that cuts each group into runs small
    enough for one task) and then by ``order``. Only run sizes are summed up
    across a group, so a group may hold most of the table. ``df`` must be stored
    or deterministic, as it is read twice.
    """
    keys = [*group, "_run"]
    df = df.withColumn("_run", run)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group or [F.lit(0)]).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (df.withColumn("_at", inside).join(starts, keys)
            .withColumn(name, F.col("_start") + F.col("_at") - 1).drop("_run", "_at", "_start"))


def runs_for(rows: int) -> int:
    """Into how many runs ``numbered`` should cut ``rows`` rows."""
    return max(1, -(-rows // ROWS_PER_RUN))


def components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Connected components of the links ``(a, b)``: ``(id, component)``, the smallest id.

    Alternates the two star steps: every node hands its larger neighbours, then
    its smaller ones, to the smallest id it knows. Links stay about as many, and
    the number of rounds grows with the logarithm of a component's width. Nodes
    without links do not appear.
    """
    links = saved(edges.where("a <> b")
                  .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    mark = None
    for _ in range(max_rounds):
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        links = saved(small, "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return links.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        links.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
