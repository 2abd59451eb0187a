"""Evidence jobs over a data folder: one table per pair or gene that brings the other results together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genedup.operators import duplicate_fate, enrichment, evidence, ontology
from genedup.operators import pairs as pair_ops
from genedup.operators import similarity as sim
from genedup.plans import domains, gene_pairs
from genedup.plans.similarity import build_corpus
from genedup.session import apply_job_conf
from genedup.sources.tables import read_input

PAIR = ["hgnc_gene_id", "hp_hgnc_gene_id"]


def _entrez_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coding pair rows, repeats kept, with the Entrez ids of both ends."""
    apply_job_conf(spark)
    registry = read_input(spark, data_dir, "registry")
    pairs = pair_ops.coding_pairs(registry, read_input(spark, data_dir, "homologs"), drop_repeats=False)
    return pair_ops.with_entrez_ends(registry, pairs)


def closest_paralog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gene's most identical paralog gene, and whether the two choose each other: likely backup genes."""
    apply_job_conf(spark)
    registry, homologs = read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs")
    return evidence.closest_paralog(pair_ops.coding_pairs(registry, homologs, drop_repeats=False))


def branch_scorable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per duplication age and branch, the share of pairs that annotations allow to score."""
    rows = _entrez_rows(spark, data_dir).select("hp_subtype_ordinal", "entrez_gene", "entrez_paralog").distinct()
    return evidence.scorable_share(sim.score_rows(rows, build_corpus(spark, data_dir)))


def propose_gene_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate annotations for genes without curated terms, taken from their close paralog genes."""
    close = evidence.close_entrez_pairs(_entrez_rows(spark, data_dir))
    closure = ontology.ancestor_closure(read_input(spark, data_dir, "go_edges"))
    terms = ontology.gene_term_sets(ontology.branch_annotation_rows(read_input(spark, data_dir, "go_annotations")))
    return evidence.propose_gene_terms(close, ontology.annotations_in_graph(terms, closure))


def duplicate_term_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms found more often than by chance among genes with a close duplicate: functions that are backed up."""
    apply_job_conf(spark)
    registry, homologs = read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs")
    genes = evidence.genes_with_close_duplicates(registry, pair_ops.coding_pairs(registry, homologs, drop_repeats=False))
    return enrichment.term_enrichment(genes, ontology.ancestor_closure(read_input(spark, data_dir, "go_edges")),
                                      ontology.branch_annotation_rows(read_input(spark, data_dir, "go_annotations")))


def identity_for_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each pair's identity lies from what is usual for its age: duplicates that changed fast, or were made alike again."""
    apply_job_conf(spark)
    registry, homologs = read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs")
    return duplicate_fate.identity_for_age(pair_ops.coding_pairs(registry, homologs, drop_repeats=False))


def local_duplication_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per duplication age, the share of pairs on one chromosome against chance: local or dispersed duplication."""
    apply_job_conf(spark)
    registry, homologs = read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs")
    return duplicate_fate.local_duplication_by_age(registry, homologs, pair_ops.coding_pairs(registry, homologs, drop_repeats=False))


def term_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ontology term, how often both genes of a duplicate pair carry it when one does: functions that survive duplication."""
    apply_job_conf(spark)
    pairs = pair_ops.homolog_entrez_pairs(read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs"))
    terms = ontology.gene_term_sets(ontology.branch_annotation_rows(read_input(spark, data_dir, "go_annotations")))
    return duplicate_fate.term_retention(pairs, terms, ontology.ancestor_closure(read_input(spark, data_dir, "go_edges")))


def recover_unmapped_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry genes without an Ensembl id that match an unmapped homolog gene by name, to win back lost pairs."""
    apply_job_conf(spark)
    return evidence.recover_unmapped_genes(read_input(spark, data_dir, "registry"), read_input(spark, data_dir, "homologs"))


def release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coding pairs added, removed or changed since the previous release of the homologs."""
    apply_job_conf(spark)
    registry = read_input(spark, data_dir, "registry")
    new, old = (pair_ops.coding_pairs(registry, read_input(spark, data_dir, name), drop_repeats=False)
                for name in ("homologs", "homologs_previous"))
    return evidence.release_changes(new, old)


def pair_evidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coding pair row with symbols, shared domains and functional similarity.

    Domains and similarity are worked out once per distinct pair and joined to the rows at the end.
    """
    apply_job_conf(spark)
    registry = read_input(spark, data_dir, "registry")
    homologs = read_input(spark, data_dir, "homologs")
    keys = pair_ops.with_entrez_ends(registry, pair_ops.coding_pair_keys(registry, homologs))
    known = (sim.score_rows(keys, build_corpus(spark, data_dir)).drop("entrez_gene", "entrez_paralog")
             .join(domains.shared_domain_pairs(spark, data_dir), PAIR, "left")
             .join(domains.pair_pfam_jaccard(spark, data_dir), PAIR, "left"))
    symbol, partner = (registry.select(F.col("hgnc_id").alias(key), F.col("symbol").alias(name))
                       for key, name in zip(PAIR, ("symbol", "hp_symbol")))
    rows = pair_ops.coding_pairs(registry, homologs)
    return rows.join(symbol, PAIR[0], "left").join(partner, PAIR[1], "left").join(known, PAIR, "left").select(
        "hgnc_gene_id", "symbol", "hp_hgnc_gene_id", "hp_symbol", *rows.columns[2:], "shared_interpro", "shared_pfam",
        F.col("jaccard").alias("pfam_jaccard"), *sim.SCORE_COLUMNS.values())


def gene_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per registry gene with its duplication, family, domain, annotation and similarity figures."""
    apply_job_conf(spark)
    genes = read_input(spark, data_dir, "registry").select("hgnc_id", "symbol", "entrez_id")
    corpus = build_corpus(spark, data_dir)
    scores = sim.pair_go_similarity(gene_pairs.entrez_pairs(spark, data_dir), corpus)
    means = scores.groupBy(F.col("entrez_gene").alias("entrez_id")).agg(*(F.avg(name).alias(f"mean_{name}") for name in sim.SCORE_COLUMNS.values()))
    terms = ontology.gene_term_sets(ontology.branch_annotation_rows(read_input(spark, data_dir, "go_annotations")))
    closest = closest_paralog(spark, data_dir).select("hgnc_id", "closest_id", F.col("identity").alias("closest_identity"))
    counts = [(domains.interpro_domains(spark, data_dir), "hgnc_id", "n_interpro"),
              (domains.pfam_domains(spark, data_dir), "hgnc_id", "n_pfam"), (terms, "entrez_id", "n_terms")]
    out = (genes.join(gene_pairs.paralog_count_per_gene(spark, data_dir), "hgnc_id", "left")
           .join(gene_pairs.paralog_families(spark, data_dir).select("hgnc_id", "family_size"), "hgnc_id", "left")
           .join(closest, "hgnc_id", "left").join(means, "entrez_id", "left"))
    for rows, key, name in counts:
        out = out.join(rows.groupBy(key).agg(F.count(F.lit(1)).alias(name)), key, "left")
    return out.select("hgnc_id", "symbol", "entrez_id", "paralog_count", "oldest_age", "youngest_age", "family_size", "closest_id",
                      "closest_identity", *(F.coalesce(n, F.lit(0).cast("long")).alias(n) for _, _, n in counts),
                      *(f"mean_{name}" for name in sim.SCORE_COLUMNS.values()))
