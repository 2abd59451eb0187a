"""Streaming jobs over annotation and homolog files.

* ``annotation_stream_dedup``: distinct branch annotations, kept without a watermark so that rows
  arriving hundreds of days late are still matched against everything seen.
* ``annotation_monthly_counts_stream``: per (month, branch, gene) row counts as an update-mode
  aggregation; every micro-batch writes its changed keys to its own folder (idempotent on replay),
  and the counts table is the latest value per key summed per (month, branch).
* ``homolog_stream_two_way_profile``: homolog rows deduplicated across batches, mapped against the
  fixed registry (stream-static joins), and counted per (gene, age) at each threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from genedup.functions.clades import age_ordinal, recode_subtype
from genedup.functions.cleaning import present
from genedup.functions.identity import THRESHOLDS, passes
from genedup.operators.ontology import BRANCHES
from genedup.operators.pairs import HOMOLOG_COLUMNS, HP, ensembl_lookup, with_clean_identities
from genedup.operators.profiles import AGE, GENE, count_column, profile_from_counts
from genedup.schemas import GO_ANNOTATIONS, HOMOLOGS
from genedup.session import apply_job_conf
from genedup.sources.snapshots import read_latest, write_snapshot
from genedup.sources.tables import read_input

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _prepare(spark: SparkSession) -> None:
    apply_job_conf(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one input table: a folder of Parquet files, or one file inside ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def _run(writer, trigger: dict | None) -> None:
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()


def _batch_writer(changes_dir: str):
    """foreachBatch function writing each micro-batch to its own folder; a replayed batch overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")
    return write


def latest_counts(spark: SparkSession, state_dir: str, keys: list[str], counts: list[str]) -> DataFrame:
    """The current counts per key, which only ever grow: the largest value written for each.

    They are stored as the next base table, with the last batch that reached them; the next call reads that
    table and the batches after it, not the whole history.
    """
    base = read_latest(spark, f"{state_dir}/base")
    reader = spark.read if base is None else spark.read.schema(base.schema)
    changes = reader.parquet(f"{state_dir}/changes")
    if base is not None:
        seen = base.agg(F.coalesce(F.max("batch_id"), F.lit(-1))).first()[0]
        changes = changes.where(F.col("batch_id") > seen).unionByName(base)
    latest = changes.groupBy(*keys).agg(*(F.max(c).alias(c) for c in [*counts, "batch_id"]))
    return spark.read.parquet(write_snapshot(spark, f"{state_dir}/base", latest)).drop("batch_id")


def annotation_stream_dedup(spark: SparkSession, source_dir: str, state_dir: str,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``state_dir/table`` equal to the distinct branch annotations of everything read so far."""
    _prepare(spark)
    rows = (read_table_stream(spark, source_dir, "go_annotations", GO_ANNOTATIONS, max_files_per_trigger)
            .where(F.col("ontology").isin(*BRANCHES) & F.col("entrez_id").isNotNull() & F.col("term").isNotNull())
            .select("entrez_id", "term", "evidence", "ontology")
            .dropDuplicates())
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("path", f"{state_dir}/table").option("checkpointLocation", f"{state_dir}/checkpoint"))
    _run(writer, trigger)
    return spark.read.parquet(f"{state_dir}/table")


def annotation_monthly_counts_stream(spark: SparkSession, source_dir: str, state_dir: str,
                                     trigger: dict | None = None,
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per (month, branch) row and distinct-gene counts current; late rows count in their month."""
    _prepare(spark)
    rows = (read_table_stream(spark, source_dir, "go_annotations", GO_ANNOTATIONS, max_files_per_trigger)
            .where(F.col("annotated_at").isNotNull())
            .select(F.date_trunc("month", "annotated_at").alias("month"), "ontology", "entrez_id"))
    per_gene = rows.groupBy("month", "ontology", "entrez_id").agg(F.count(F.lit(1)).alias("n"))
    changes = f"{state_dir}/changes"
    writer = (per_gene.writeStream.outputMode("update").foreachBatch(_batch_writer(changes))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    _run(writer, trigger)
    latest = latest_counts(spark, state_dir, ["month", "ontology", "entrez_id"], ["n"])
    counts = latest.groupBy("month", "ontology").agg(F.sum("n").cast("bigint").alias("n_rows"),
                                                     F.count("entrez_id").alias("n_genes"))
    counts.write.mode("overwrite").parquet(f"{state_dir}/counts")
    return spark.read.parquet(f"{state_dir}/counts")


def homolog_stream_two_way_profile(spark: SparkSession, source_dir: str, registry: DataFrame, state_dir: str,
                                   trigger: dict | None = None, max_files_per_trigger: int | None = None,
                                   thresholds=THRESHOLDS) -> DataFrame:
    """Keep the two-way identity profile current while homolog rows arrive."""
    _prepare(spark)
    h = (with_clean_identities(read_table_stream(spark, source_dir, "homologs", HOMOLOGS, max_files_per_trigger))
         .where(present(F.col(f"{HP}ensembl_gene")))
         .select(*HOMOLOG_COLUMNS)
         .dropDuplicates())
    src = ensembl_lookup(registry, GENE)
    par = ensembl_lookup(registry, "hp_hgnc_gene_id")
    mapped = (h.join(src, h["ensembl_gene_id"] == src[f"_{GENE}_key"])
              .join(par, h[f"{HP}ensembl_gene"] == par["_hp_hgnc_gene_id_key"]))
    subtype = recode_subtype(F.col(f"{HP}subtype"))
    pairs = mapped.select(GENE, age_ordinal(subtype).alias(AGE),
                          F.col(f"{HP}perc_id").alias("hp_perc_id"), F.col(f"{HP}perc_id_r1").alias("hp_perc_id_r1"))
    counts = (pairs.where(passes(min(thresholds), True)).groupBy(GENE, AGE)
              .agg(*[F.count_if(passes(t, True)).alias(count_column(t)) for t in thresholds]))
    changes = f"{state_dir}/changes"
    writer = (counts.writeStream.outputMode("update").foreachBatch(_batch_writer(changes))
              .option("checkpointLocation", f"{state_dir}/checkpoint"))
    _run(writer, trigger)
    latest = latest_counts(spark, state_dir, [GENE, AGE], [count_column(t) for t in thresholds])
    profile = profile_from_counts(registry, latest, thresholds)
    profile.write.mode("overwrite").parquet(f"{state_dir}/profile")
    return spark.read.parquet(f"{state_dir}/profile")


def registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "registry")
