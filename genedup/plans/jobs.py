"""End-to-end jobs that write files: paralog exports, TSV round trips, cleaned homologs, similarity table.

Outputs go under a folder per input data folder (``run_dir``), so runs over different inputs never
read each other's files. Text files are replaced together once all of them are written, so a run that is refused or
stopped leaves the earlier ones, and one started again ends with the same rows.
"""

from __future__ import annotations

import hashlib
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.functions.identity import THRESHOLDS
from genedup.operators import domains as dom
from genedup.operators import pairs as pair_ops
from genedup.operators import profiles as profile_ops
from genedup.operators import similarity as sim
from genedup.operators.quality import homologs_clean as clean_homologs
from genedup.plans.similarity import build_corpus
from genedup.schemas import PAIRS, PROFILE
from genedup.session import apply_job_conf, materialize, output_root
from genedup.sources.kept import input_version
from genedup.sources.tables import read_input
from genedup.sources.tsv import read_tsv, write_all_tsv_gzip, write_tsv_gzip

PAIRS_INPUTS = "gene_pairs/inputs"
PAIRS_FILE = "gene_pairs/pairs.tsv.gz"
ONE_WAY_FILE = "gene_pairs/identity_profile_one_way.tsv.gz"
TWO_WAY_FILE = "gene_pairs/identity_profile_two_way.tsv.gz"


def run_dir(spark: SparkSession, data_dir: str) -> str:
    """Output folder of the jobs run over ``data_dir``: its name plus a short hash of its full path."""
    full = data_dir.rstrip("/")
    tag = hashlib.sha1(full.encode()).hexdigest()[:10]
    return f"{output_root(spark)}/{os.path.basename(full) or 'data'}-{tag}"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def write_gene_pairs(registry: DataFrame, homologs: DataFrame, out: str) -> DataFrame:
    """Write the pair file and both identity profiles under ``out``; returns the pairs from the scratch folder."""
    pairs = materialize(pair_ops.coding_pairs(registry, homologs), "coding-pairs")
    profiles = {two_way: profile_ops.export_headers(profile_ops.identity_profile(registry, pairs, THRESHOLDS, two_way), two_way)
                for two_way in (False, True)}
    write_all_tsv_gzip({f"{out}/{PAIRS_FILE}": pairs, f"{out}/{ONE_WAY_FILE}": profiles[False], f"{out}/{TWO_WAY_FILE}": profiles[True]})
    return pairs


def publish_result_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pairs, both profiles and both domain sets as files with the column headers of the homology export, and their inventory.

    Scripts written for that export's names (``hsapiens_paralog_...``) read these files unchanged. Returns per file and
    column (file, position, header, n_rows, n_missing), as found in the saved files. All files are replaced, or none.
    """
    apply_job_conf(spark)
    out = out_dir or f"{run_dir(spark, data_dir)}/published"
    registry, domains = read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "domains")
    pairs = materialize(pair_ops.coding_pairs(registry, read_input(spark, data_dir, "homologs")), "coding-pairs")
    results = {"pairs": pairs}
    for two_way, name in ((False, "profile_one_way"), (True, "profile_two_way")):
        results[name] = profile_ops.export_headers(profile_ops.identity_profile(registry, pairs, THRESHOLDS, two_way), two_way)
    results |= {source: dom.gene_domains(registry, domains, source) for source in dom.SOURCES}
    results = {name: df.toDF(*map(pair_ops.long_name, df.columns)) for name, df in results.items()}
    write_all_tsv_gzip({f"{out}/{name}.tsv.gz": df for name, df in results.items()})
    return reduce(DataFrame.unionByName, (column_inventory(name, read_tsv(spark, f"{out}/{name}.tsv.gz")) for name in results))


def column_inventory(name: str, saved: DataFrame) -> DataFrame:
    """(file, position, header, n_rows, n_missing) for each column of a saved table, from one pass over it."""
    counts = saved.agg(F.count("*").alias("n"), *(F.count_if(F.col(f"`{c}`").isNull()).alias(f"missing{i}") for i, c in enumerate(saved.columns)))
    columns = F.array(*(F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("header"), F.col("n").alias("n_rows"),
                                 F.col(f"missing{i}").alias("n_missing")) for i, c in enumerate(saved.columns)))
    return counts.select(F.lit(name).alias("file"), F.inline(columns))


def build_paralog_outputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The paralog job: pairs and both identity profiles written as gzip TSV; returns the pairs.

    The pair table is written once to the shared scratch folder and feeds the pair file and both profiles. Profile files carry
    the count headers ``unidir.%identical.aa>T`` and ``bidir.%identical.aa>T``.
    """
    apply_job_conf(spark)
    out = out_dir or run_dir(spark, data_dir)
    return write_gene_pairs(read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs"), out)


def pairs_tsv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair table as gzip TSV and read it back by header name with nulls and numbers intact."""
    apply_job_conf(spark)
    path = f"{run_dir(spark, data_dir)}/roundtrip/{PAIRS_FILE}"
    registry = read_input(spark, data_dir, "registry")
    write_tsv_gzip(pair_ops.coding_pairs(registry, read_input(spark, data_dir, "homologs")), path)
    return read_tsv(spark, path, PAIRS)


def profile_tsv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the two-way profile with its export headers and read it back as ``n_ge_T`` columns."""
    apply_job_conf(spark)
    path = f"{run_dir(spark, data_dir)}/roundtrip/{TWO_WAY_FILE}"
    registry = read_input(spark, data_dir, "registry")
    pairs = pair_ops.coding_pairs(registry, read_input(spark, data_dir, "homologs"))
    profile = profile_ops.identity_profile(registry, pairs, THRESHOLDS, two_way=True)
    write_tsv_gzip(profile_ops.export_headers(profile, True), path)
    return read_tsv(spark, path, PROFILE, rename=profile_ops.import_headers(True))


def homologs_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned, distinct homolog rows; impossible identities are written to a quarantine table."""
    apply_job_conf(spark)
    out = out_dir or f"{run_dir(spark, data_dir)}/homologs_clean"
    clean, quarantined = clean_homologs(read_input(spark, data_dir, "homologs"))
    clean.write.mode("overwrite").parquet(f"{out}/clean")
    quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/clean")


def build_similarity_output(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The similarity job: read the saved pair table by header, score every pair, save the table.

    The pair file is the one the paralog job writes for the same inputs; it is produced first when
    absent or made from other input files. The corpus (closure, information content, term sets) is built once for all branches.
    """
    apply_job_conf(spark)
    out = out_dir or run_dir(spark, data_dir)
    pairs_path, inputs = f"{out}/{PAIRS_FILE}", input_version(spark, data_dir, "registry", "homologs")
    noted = f"{out}/{PAIRS_INPUTS}"
    if not (_path_exists(spark, pairs_path) and _path_exists(spark, noted) and spark.read.text(noted).first()[0] == inputs):
        build_paralog_outputs(spark, data_dir, out)
        spark.createDataFrame([(inputs,)], "value string").write.mode("overwrite").text(noted)
    registry = read_input(spark, data_dir, "registry")
    saved = read_tsv(spark, pairs_path, PAIRS)
    scored = sim.pair_go_similarity(pair_ops.entrez_pairs(registry, saved), build_corpus(spark, data_dir))
    target = f"{out}/similarity/pair_go_similarity"
    scored.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
