"""Loading landing files into the raw tables.

CSV files (one header line) carry every feed but the clickstream, which lands
as JSON files each holding one array of objects. Fields are read as strings,
trimmed, the null tokens ``NULL``, ``null``, ``N/A`` and the empty field become
null, and each field is then cast to its declared type; a row with a field
that fails its cast is rejected and counted, not loaded.

A load appends to ``<raw_dir>/<table>.parquet`` and records the landing file
path in ``_source_file``. A list of loaded files is read before any landing file
is opened, so a rerun costs a folder listing. Nothing is appended twice, also
after a failure: the append of one table is a single Spark job, which commits all
of its files or none, and files are announced in the list before it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from clientele.config import DEFAULT_AS_OF
from clientele.functions.columns import ntz
from clientele.sources.raw import RAW_TABLES, feed_schema, table_path
from clientele.sources.tables import append_table, path_exists

NULL_TOKENS = ["NULL", "null", "N/A", ""]

#: Landing format of each feed.
FEED_FORMATS = {name: ("json" if name == "raw_clickstream" else "csv") for name in RAW_TABLES}


#: What became of each landing file.
FILE_OUTCOMES = "source_file string, status string, rows_loaded bigint, rows_rejected bigint, loaded_at timestamp_ntz"


def _as_strings(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema])


def normalise_field(c: Column) -> Column:
    """Trim, and map the null tokens to null."""
    t = F.trim(c)
    return F.when(t.isin(NULL_TOKENS), F.lit(None)).otherwise(t)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Comma-separated files with one header line, every field as a trimmed string."""
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .schema(_as_strings(schema))
        .csv(path)
    )


def read_json(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """JSON files each holding one array of objects; the outer array becomes rows.

    A task holds a whole file at once, so a feed should land in files of some
    100 MB at most. They are parsed from memory: Spark's file reader goes back to
    the file for each number that becomes a string. A file that isn't valid JSON
    gives one row of nulls.
    """
    rows = F.from_json("value", ArrayType(_as_strings(schema)))
    invalid = F.array(F.lit(None).cast(_as_strings(schema)))
    return spark.read.option("wholetext", True).text(path).select(F.inline(F.coalesce(rows, invalid)))


def with_load_metadata(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add ``_source_file`` (the file each row was read from) and ``_loaded_at``.

    ``loaded_at`` defaults to the current time of the run.
    """
    stamp = ntz(loaded_at) if loaded_at is not None else F.localtimestamp()
    return df.select(
        "*", F.col("_metadata.file_path").alias("_source_file"), stamp.cast("timestamp_ntz").alias("_loaded_at")
    )


def typed_feed(df: DataFrame, schema: StructType, loaded_at: datetime) -> DataFrame:
    """Normalise, cast and stamp a string-typed landing read; adds ``_rejected``."""
    values = {f.name: normalise_field(F.col(f.name)) for f in schema}
    casts = {f.name: values[f.name].try_cast(f.dataType) for f in schema}
    bad = F.lit(False)
    for f in schema:
        bad = bad | (values[f.name].isNotNull() & casts[f.name].isNull())
    return df.select(
        *[casts[f.name].alias(f.name) for f in schema],
        F.col("_metadata.file_path").alias("_source_file"),
        ntz(loaded_at).alias("_loaded_at"),
        bad.alias("_rejected"),
    )


def unseen_files(spark: SparkSession, landing: str, listed: str, target: str) -> list[Row]:
    """Landing files without an outcome in the list at ``listed``, by ``path`` and ``source_file``; none is opened.

    A load that died may have stored rows of files that it had only announced. Only
    then, or when a raw table has no list yet, the raw table is asked for its files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing)
    files = files.select("path", F.col("_metadata.file_path").alias("source_file"))
    known = path_exists(spark, listed)
    if known:
        outcomes = spark.read.schema(FILE_OUTCOMES).parquet(listed)
        files = files.join(outcomes.where("status != 'STARTED'"), "source_file", "left_anti").checkpoint()
        doubtful = files.join(outcomes, "source_file", "left_semi")
    else:
        doubtful = files
    if path_exists(spark, target) and doubtful.limit(1).count():
        stored = spark.read.parquet(target).groupBy(F.col("_source_file").alias("source_file"))
        stored = stored.agg(F.count("*").alias("rows_loaded"), F.max("_loaded_at").alias("loaded_at"))
        stored = stored.join(doubtful, "source_file", "left_semi").checkpoint()
        append_table(stored.select("source_file", F.lit("LOADED").alias("status"), "rows_loaded", F.lit(None).cast("bigint").alias("rows_rejected"), "loaded_at"), listed)
        files = files.join(stored, "source_file", "left_anti")
    return files.collect()


def load_feed(
    spark: SparkSession,
    name: str,
    landing_dir: str,
    raw_dir: str,
    loaded_at: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Append the new landing files of one feed to its raw table; returns one count row.

    ``<raw_dir>/loaded_files/<table>`` lists the outcome of every file, also of those
    that hold no valid row.
    """
    schema = feed_schema(name)
    target, listed = table_path(raw_dir, name), f"{raw_dir.rstrip('/')}/loaded_files/{name}"
    new = unseen_files(spark, f"{landing_dir}/{name}", listed, target)
    counts = F.count_if(~F.col("_rejected")).alias("rows_loaded"), F.count_if(F.col("_rejected")).alias("rows_rejected")
    outcomes = spark.createDataFrame([(row.source_file, "STARTED", 0, 0, loaded_at) for row in new], FILE_OUTCOMES)
    if new:
        reader = read_json if FEED_FORMATS[name] == "json" else read_csv
        feed = typed_feed(reader(spark, [row.path for row in new], schema), schema, loaded_at).checkpoint()
        append_table(outcomes, listed)
        append_table(feed.where(~F.col("_rejected")).drop("_rejected"), target)
        found = feed.groupBy(F.col("_source_file").alias("source_file")).agg(*counts)
        outcomes = (
            outcomes.select("source_file", "loaded_at")
            .join(found, "source_file", "left")
            .na.fill(0)
            .withColumn("status", F.when(F.col("rows_loaded") > 0, "LOADED").otherwise("NO VALID ROWS"))
            .select(*outcomes.columns)
            .checkpoint()
        )
        append_table(outcomes, listed)
    return outcomes.agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("rows_loaded", "rows_rejected"))
    ).select(F.lit(name).alias("table_name"), "rows_loaded", "rows_rejected")


def load_raw_feeds(
    spark: SparkSession,
    landing_dir: str,
    raw_dir: str,
    loaded_at: datetime = DEFAULT_AS_OF,
    audit_path: str | None = None,
) -> DataFrame:
    """Load all seven feeds from ``<landing_dir>/<table>/`` into ``<raw_dir>``.

    Returns (table_name, rows_loaded, rows_rejected), one row per feed, and
    appends one ``RAW`` audit record per feed to ``audit_path`` (default
    ``<raw_dir>/audit_log``).
    """
    from clientele.config import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    parts = [load_feed(spark, name, landing_dir, raw_dir, loaded_at) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.checkpoint()
    audit = audit_path or f"{raw_dir.rstrip('/')}/audit_log"
    append_table(load_audit_records(spark, out, audit, loaded_at), audit)
    return out


def load_audit_records(spark: SparkSession, counts: DataFrame, audit_path: str, loaded_at: datetime) -> DataFrame:
    """Audit rows for a load: ids continue after the largest id already in ``audit_path``."""
    if path_exists(spark, audit_path):
        prev = spark.read.parquet(audit_path).agg(F.coalesce(F.max("audit_id"), F.lit(0)).alias("_prev"))
    else:
        prev = spark.range(1).select(F.lit(0).cast("bigint").alias("_prev"))
    order = F.create_map(*[x for i, n in enumerate(RAW_TABLES, 1) for x in (F.lit(n), F.lit(i))])
    stamp = ntz(loaded_at)
    return counts.crossJoin(F.broadcast(prev)).select(
        (F.col("_prev") + order[F.col("table_name")]).cast("bigint").alias("audit_id"),
        F.lit("RAW").alias("layer"),
        F.concat(F.lit("load_"), F.col("table_name")).alias("step"),
        F.lit("SUCCESS").alias("status"),
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.col("rows_rejected").cast("bigint").alias("rows_failed"),
        stamp.alias("started_at"),
        stamp.alias("completed_at"),
        F.lit(None).cast("bigint").alias("duration_seconds"),
        F.lit(None).cast("string").alias("error_message"),
        stamp.alias("created_at"),
    )
