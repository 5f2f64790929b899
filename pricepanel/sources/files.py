"""CSV and Parquet reading and writing of the panel, scaled copies of it, and
the storage-format benchmark.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.functions.columns import null_if_nan
from pricepanel.sources.panel import PANEL_COLUMNS, PANEL_SCHEMA, PRICE_COLUMNS

MB = float(2 ** 20)
ROWS_PER_TASK = 1_000_000

# CSV options shared by writer and reader: a header line, NULL as an empty field and
# an empty text as "", NaN as the text NaN, and text kept exactly (no trimming).
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CORRUPT = "_corrupt_record"
EMPTY_TEXT = "\u0001"


def scale_panel(panel: DataFrame, scale: int) -> DataFrame:
    """``scale`` renamed copies of every row: copy 0 unchanged, copy i named ``name_v<i>``.

    The copies come from a generator (``explode`` of a sequence) inside each
    task, so scaling needs neither a join nor a shuffle.
    """
    if int(scale) != scale or scale < 1:
        raise ValueError(f"scale must be an integer of at least 1, got {scale}")
    copies = panel.withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(int(scale) - 1))))
    name = F.when(F.col("__copy") == 0, F.col("name")).otherwise(
        F.concat(F.col("name"), F.lit("_v"), F.col("__copy").cast("string")))
    return copies.select(*[name.alias("name") if c == "name" else F.col(c) for c in panel.columns])


def spread(panel: DataFrame, scale: int) -> DataFrame:
    """The panel cut into enough runs of tickers and days that many tasks can copy and store it ``scale`` times.

    A small table is often one file that a single task reads, and copies stay in the task
    that makes them. Neighbouring rows stay together, so the stored table compresses as well.
    """
    tasks = max(panel.sparkSession.sparkContext.defaultParallelism, panel.count() * scale // ROWS_PER_TASK)
    return panel.repartitionByRange(tasks, "name", "date")


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV folder with a header line and the panel's columns in order; no index."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted field in a CSV folder holds a line break.

    The line it begins on then has an odd number of quotes. Lines are looked at in
    parallel, up to the first such line.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: T.StructType = PANEL_SCHEMA,
             quoted_breaks: bool | None = None) -> DataFrame:
    """CSV folder read with an explicit schema: no inference pass.

    Large files are split among tasks, unless quoted fields hold line breaks: then
    each file is read by one task. ``quoted_breaks`` says so if the caller knows.
    """
    if quoted_breaks is None:
        quoted_breaks = has_quoted_breaks(spark, path)
    # The reader turns "" into NULL like an empty field unless it stands for something else.
    read = spark.read.schema(schema).options(**CSV_OPTIONS).options(multiLine=quoted_breaks, emptyValue=EMPTY_TEXT).csv(path)
    return read.select(*[
        F.when(F.col(f.name) == EMPTY_TEXT, "").otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, codec: str = "snappy", mode: str = "errorifexists") -> None:
    df.write.mode(mode).option("compression", codec).parquet(path)


def ingest_csv_panel(spark: SparkSession, source: str, out_path: str, quarantine_path: str) -> DataFrame:
    """Load a folder of daily price CSV files into the typed panel.

    Every field is read as text and checked before it is converted: a date must be a
    calendar date, a price a plain number, NaN or empty, a volume a whole number or
    empty, and a name must not be empty. Lines that fail, or have too few or too many
    fields, go to ``quarantine_path`` with their text and file; the good lines are
    cleaned (NaN as NULL, exact repeats once) and written as Parquet to ``out_path``.
    Returns the stored panel. A file whose header names other columns, or the same in
    another order, raises an error.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*PANEL_COLUMNS, CORRUPT]])
    parsed = (
        spark.read.schema(schema).options(**CSV_OPTIONS).option("enforceSchema", "false")
        .option("multiLine", has_quoted_breaks(spark, source))
        .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
        .csv(source)
        .withColumn("__file", F.col("_metadata.file_path"))
    )
    date = F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("date").try_cast("date"))
    fine = (
        F.col(CORRUPT).isNull() & date.isNotNull() & (F.coalesce("name", F.lit("")) != "")
        & _empty_or(F.col("volume"), r"^[+-]?\d+$", "bigint")
    )
    for c in PRICE_COLUMNS:
        fine = fine & _empty_or(F.col(c), r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)$", "double")
    rejected = parsed.where(~fine).select(
        F.coalesce(F.col(CORRUPT), F.array_join(F.array(*PANEL_COLUMNS), ",", "")).alias("line"),
        F.col("__file").alias("file"),
    )
    rejected.write.mode("errorifexists").parquet(quarantine_path)
    good = parsed.where(fine).select(
        date.alias("date"), *[null_if_nan(F.col(c).try_cast("double")).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").try_cast("bigint").alias("volume"), "name"
    ).dropDuplicates()
    good.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(PANEL_SCHEMA).parquet(out_path)


def _empty_or(field: Column, pattern: str, kind: str) -> Column:
    """True for an empty field, and for text of the given form that fits the type."""
    return field.isNull() | (field == "") | (field.rlike(pattern) & field.try_cast(kind).isNotNull())


def data_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files Spark wrote under ``path`` (markers excluded)."""
    sizes = (
        spark.read.format("binaryFile").option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true").load(path).select("length")
    )
    total = sizes.agg(F.sum("length")).first()[0]
    return int(total or 0)


def file_fingerprint(spark: SparkSession, path: str) -> str:
    """Tells whether a table's files are still the same, by their names, sizes and times.

    Only the list of files is read. Writing a table anew changes it, equal rows or not.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}-{row[1]}"


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum of the rows, to compare tables cheaply."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    return int(row["n"]), int(row["h"] or 0)


@dataclass
class Variant:
    format: str
    codec: str | None

    @property
    def folder(self) -> str:
        return self.format if self.codec is None else f"{self.format}_{self.codec}"


DEFAULT_VARIANTS = [Variant("csv", None)] + [
    Variant("parquet", c) for c in ["none", "snappy", "gzip", "zstd", "lz4", "brotli"]
]

BENCHMARK_SCHEMA = T.StructType([
    T.StructField("scale", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("codec", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("file_size_mb", T.DoubleType()),
    T.StructField("write_time", T.DoubleType()),
    T.StructField("write_std", T.DoubleType()),
    T.StructField("read_time", T.DoubleType()),
    T.StructField("read_std", T.DoubleType()),
    T.StructField("total_time", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def _mean_std(xs: list[float]) -> tuple[float, float]:
    m = sum(xs) / len(xs)
    return m, (sum((x - m) ** 2 for x in xs) / len(xs)) ** 0.5


def _write(df: DataFrame, v: Variant, path: str, mode: str) -> None:
    if v.format == "csv":
        write_csv(df, path, mode=mode)
    else:
        write_parquet(df, path, v.codec or "none", mode=mode)


def _read(spark: SparkSession, v: Variant, path: str, quoted_breaks: bool) -> DataFrame:
    if v.format == "csv":
        return read_csv(spark, path, quoted_breaks=quoted_breaks)
    return spark.read.schema(PANEL_SCHEMA).parquet(path)


def _root_cause(exc: Exception) -> str:
    """The innermost cause of a failed write, in one line."""
    lines = [ln.strip() for ln in str(exc).splitlines() if ln.strip()]
    causes = [ln for ln in lines if ln.startswith("Caused by:")]
    text = causes[-1][len("Caused by:"):].strip() if causes else (lines[0] if lines else type(exc).__name__)
    return text[:500]


def benchmark_formats(spark: SparkSession, panel: DataFrame, out_dir: str,
                      scales: tuple[int, ...] = (1, 10, 100), repeats: int = 5,
                      variants: list[Variant] | None = None) -> DataFrame:
    """Write the panel at each scale in each format ``repeats`` times and read it back.

    Each scaled panel is checkpointed once, so every timed write starts from
    the same stored input. The first write of each scale and variant creates
    its folder (and fails if it exists); later writes replace that folder; reads scan every column (a no-op sink forces the
    whole read). The first read-back is checked against the written rows by
    count and checksum. A codec the platform lacks gives a row with the error
    and no figures instead of failing the job.
    """
    variants = variants or DEFAULT_VARIANTS
    results = []
    for scale in scales:
        source = scale_panel(spread(panel.select(*PANEL_COLUMNS), scale), scale).checkpoint(eager=True)
        expected = fingerprint(source)
        for v in variants:
            path = os.path.join(out_dir, f"{scale}x", v.folder)
            label = (f"{scale}x", v.format, v.codec)
            try:
                writes, reads = [], []
                for attempt in range(repeats):
                    # The first write creates the folder; later ones replace only it.
                    mode = "errorifexists" if attempt == 0 else "overwrite"
                    t0 = time.perf_counter()
                    _write(source, v, path, mode)
                    writes.append(time.perf_counter() - t0)
                size = data_bytes(spark, path)
                breaks = v.format == "csv" and has_quoted_breaks(spark, path)
                for _ in range(repeats):
                    t0 = time.perf_counter()
                    _read(spark, v, path, breaks).write.format("noop").mode("overwrite").save()
                    reads.append(time.perf_counter() - t0)
                back = fingerprint(_read(spark, v, path, breaks))
                if back != expected:
                    raise RuntimeError(f"read-back differs from the written rows: {back} != {expected}")
                wm, ws = _mean_std(writes)
                rm, rs = _mean_std(reads)
                results.append((*label, back[0], size / MB, wm, ws, rm, rs, wm + rm, None))
            except Exception as exc:
                # Only a codec that the platform lacks is reported in the row.
                if not any(sign in str(exc) for sign in ("BadConfigurationException", "CODEC_NOT_AVAILABLE")):
                    raise
                results.append((*label, None, None, None, None, None, None, None, _root_cause(exc)))
    return spark.createDataFrame(results, BENCHMARK_SCHEMA)
