"""Jobs over the benchmark run logs: storage formats and table operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricepanel.operators import measurements as ms
from pricepanel.sources.panel import table_path

STORAGE_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("scale", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("format", T.StringType()),
    T.StructField("codec", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("file_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
])

OP_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("operation", T.StringType()),
    T.StructField("engine", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
])


def _storage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = spark.read.schema(STORAGE_RUNS_SCHEMA).parquet(table_path(tables_dir, "storage_runs"))
    return ms.storage_run_summary(runs)


def _op_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = spark.read.schema(OP_RUNS_SCHEMA).parquet(table_path(tables_dir, "op_runs"))
    return ms.operation_run_summary(runs)


def storage_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _storage_summary(spark, tables_dir)


def storage_vs_csv_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.storage_vs_csv(_storage_summary(spark, tables_dir))


def best_storage_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.best_storage_variant(_storage_summary(spark, tables_dir))


def storage_benchmark_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The storage benchmark's report: rounded times and sizes, gains over CSV, best variant."""
    return ms.storage_report(_storage_summary(spark, tables_dir))


def operation_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _op_summary(spark, tables_dir)


def operation_speedups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.operation_speedups(_op_summary(spark, tables_dir))


def best_engine_per_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.best_engine(_op_summary(spark, tables_dir))


# --- The same results in SQL over views named like the tables. -------------


def exact_std_sql(expr: str, scale: str, ddof: int = 0) -> str:
    """SQL for the standard deviation of whole units, converted like ``integer_to_double``."""
    h = f"CAST({expr} AS HUGEINT)"
    spread = f"(count({expr}) * sum({h} * {h}) - sum({h}) * sum({h}))"
    as_double = (f"(CAST({spread} // 1099511627776 AS DOUBLE) * 1099511627776.0"
                 f" + CAST({spread} % 1099511627776 AS DOUBLE))")
    return (f"CASE WHEN count({expr}) > {ddof} THEN sqrt(({as_double}"
            f" / CAST(count({expr}) * (count({expr}) - {ddof}) AS DOUBLE)) / {scale} / {scale}) END")


def exact_mean_sql(expr: str, scale: str) -> str:
    return f"CASE WHEN count({expr}) > 0 THEN (CAST(sum({expr}) AS DOUBLE) / {scale}) / CAST(count({expr}) AS DOUBLE) END"


STORAGE_SUMMARY_CTE = f"""
WITH once AS (SELECT *, CAST(round_even(seconds * 1000000000.0, 0) AS BIGINT) AS ns
              FROM (SELECT DISTINCT * FROM storage_runs)),
s AS (
  SELECT session_id, scale, format, codec,
    {exact_mean_sql("CASE WHEN phase = 'write' THEN ns END", "1000000000.0")} AS write_time,
    {exact_std_sql("CASE WHEN phase = 'write' THEN ns END", "1000000000.0")} AS write_std,
    {exact_mean_sql("CASE WHEN phase = 'read' THEN ns END", "1000000000.0")} AS read_time,
    {exact_std_sql("CASE WHEN phase = 'read' THEN ns END", "1000000000.0")} AS read_std,
    CASE WHEN count(file_bytes) FILTER (WHERE phase = 'write') > 0
         THEN (CAST(sum(file_bytes) FILTER (WHERE phase = 'write') AS DOUBLE)
               / CAST(count(file_bytes) FILTER (WHERE phase = 'write') AS DOUBLE)) / 1048576.0 END AS file_size_mb,
    count(*) FILTER (WHERE seconds IS NOT NULL) AS ok_attempts,
    count(*) FILTER (WHERE seconds IS NULL) AS failed_attempts
  FROM once GROUP BY session_id, scale, format, codec
),
summary AS (
  SELECT session_id, scale, format, codec, write_time, write_std, read_time, read_std,
         write_time + read_time AS total_time, file_size_mb, ok_attempts, failed_attempts
  FROM s
)"""

STORAGE_RUN_SUMMARY_SQL = STORAGE_SUMMARY_CTE + "\nSELECT * FROM summary"

STORAGE_VS_CSV_RATIOS_SQL = STORAGE_SUMMARY_CTE + """
SELECT v.session_id, v.scale, v.format, v.codec,
  CASE WHEN v.write_time <> 0 THEN b.write_time / v.write_time END AS write_speedup,
  CASE WHEN v.read_time <> 0 THEN b.read_time / v.read_time END AS read_speedup,
  CASE WHEN b.file_size_mb <> 0 THEN v.file_size_mb / b.file_size_mb END * 100.0 AS size_pct
FROM summary v JOIN summary b ON b.format = 'csv' AND v.session_id = b.session_id AND v.scale = b.scale
WHERE v.format <> 'csv'"""

def half_even_sql(expr: str, places: int) -> str:
    """SQL for rounding by the written decimal value, exact ties to the even digit."""
    shifted = f"(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)) * {10 ** places})"
    down = f"floor({shifted})"
    up = f"({shifted} - {down} > 0.5 OR ({shifted} - {down} = 0.5 AND {down} % 2 = 1))"
    return f"CAST({down} + CASE WHEN {up} THEN 1 ELSE 0 END AS DOUBLE) / {10 ** places}.0"


STORAGE_BENCHMARK_REPORT_SQL = STORAGE_SUMMARY_CTE + f""",
ranked AS (
  SELECT v.*, b.write_time AS csv_write, b.read_time AS csv_read, b.file_size_mb AS csv_size,
    row_number() OVER (PARTITION BY v.session_id, v.scale ORDER BY v.total_time NULLS LAST,
      CASE WHEN v.format = 'csv' THEN 0 WHEN v.codec = 'none' THEN 1 WHEN v.codec = 'snappy' THEN 2
           WHEN v.codec = 'gzip' THEN 3 WHEN v.codec = 'zstd' THEN 4 WHEN v.codec = 'lz4' THEN 5
           WHEN v.codec = 'brotli' THEN 6 ELSE 7 END, v.codec NULLS LAST) AS pick
  FROM summary v LEFT JOIN summary b ON b.format = 'csv' AND v.session_id = b.session_id AND v.scale = b.scale
)
SELECT session_id, scale, format, codec,
  {half_even_sql("write_time", 3)} AS write_time,
  {half_even_sql("read_time", 3)} AS read_time,
  {half_even_sql("total_time", 3)} AS total_time,
  {half_even_sql("file_size_mb", 3)} AS file_size_mb,
  {half_even_sql("CASE WHEN write_time <> 0 THEN csv_write / write_time END", 2)} AS write_speedup,
  {half_even_sql("CASE WHEN read_time <> 0 THEN csv_read / read_time END", 2)} AS read_speedup,
  {half_even_sql("CASE WHEN csv_size <> 0 THEN file_size_mb / csv_size END * 100.0", 1)} AS size_pct,
  total_time IS NOT NULL AND pick = 1 AS is_best
FROM ranked"""

BEST_STORAGE_FORMAT_SQL = STORAGE_SUMMARY_CTE + """,
labelled AS (
  SELECT session_id, scale,
    CASE WHEN format = 'csv' THEN 'csv' ELSE format || '/' || coalesce(codec, 'null') END AS label,
    CASE WHEN format = 'csv' THEN 0 WHEN codec = 'none' THEN 1 WHEN codec = 'snappy' THEN 2
         WHEN codec = 'gzip' THEN 3 WHEN codec = 'zstd' THEN 4 WHEN codec = 'lz4' THEN 5
         WHEN codec = 'brotli' THEN 6 ELSE 7 END AS rk,
    write_time, read_time, file_size_mb, total_time
  FROM summary
),
long AS (
  SELECT session_id, scale, label, rk, 'write_time' AS metric, write_time AS value FROM labelled
  UNION ALL SELECT session_id, scale, label, rk, 'read_time', read_time FROM labelled
  UNION ALL SELECT session_id, scale, label, rk, 'file_size_mb', file_size_mb FROM labelled
  UNION ALL SELECT session_id, scale, label, rk, 'total_time', total_time FROM labelled
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, scale, metric ORDER BY value, rk) AS pick
  FROM long WHERE value IS NOT NULL
)
SELECT session_id, scale, metric, label AS best, value FROM ranked WHERE pick = 1"""

OP_SUMMARY_CTE = f"""
WITH once AS (SELECT *, CAST(round_even(seconds * 1000000000.0, 0) AS BIGINT) AS ns
              FROM (SELECT DISTINCT * FROM op_runs)),
summary AS (
  SELECT session_id, operation, engine,
    {exact_mean_sql("ns", "1000000000.0")} AS mean_seconds,
    {exact_std_sql("ns", "1000000000.0")} AS std_seconds,
    count(*) FILTER (WHERE seconds IS NOT NULL) AS ok_attempts,
    count(*) FILTER (WHERE seconds IS NULL) AS failed_attempts
  FROM once GROUP BY session_id, operation, engine
)"""

OPERATION_RUN_SUMMARY_SQL = OP_SUMMARY_CTE + "\nSELECT * FROM summary"

OPERATION_SPEEDUPS_SQL = OP_SUMMARY_CTE + """,
sp AS (
  SELECT v.session_id, v.operation, v.engine,
    CASE WHEN v.mean_seconds <> 0 THEN b.mean_seconds / v.mean_seconds END AS speedup
  FROM summary v JOIN summary b
    ON b.engine = 'single_thread' AND v.session_id = b.session_id AND v.operation = b.operation
  WHERE v.engine <> 'single_thread'
),
m AS (
  SELECT session_id, engine,
    CASE WHEN count(speedup) > 0
         THEN list_reduce(list_prepend(0.0::DOUBLE, list(speedup ORDER BY operation COLLATE C)
                                       FILTER (WHERE speedup IS NOT NULL)), lambda a, x: a + x)
              / CAST(count(speedup) AS DOUBLE) END AS mean_speedup
  FROM sp GROUP BY session_id, engine
)
SELECT sp.session_id, sp.operation, sp.engine, sp.speedup, m.mean_speedup
FROM sp JOIN m USING (session_id, engine)"""

BEST_ENGINE_PER_OPERATION_SQL = OP_SUMMARY_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY session_id, operation ORDER BY mean_seconds,
    CASE engine WHEN 'single_thread' THEN 0 WHEN 'multi_thread' THEN 1 WHEN 'cluster' THEN 2 ELSE 3 END,
    engine) AS pick
  FROM summary WHERE mean_seconds IS NOT NULL
)
SELECT session_id, operation, engine AS best_engine, mean_seconds FROM ranked WHERE pick = 1"""
