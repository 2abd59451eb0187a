"""Evidence on single pairs and genes: closest partner, candidate annotations, id recovery, release differences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genedup.functions.identity import passes_two_way
from genedup.operators.ontology import BRANCHES
from genedup.operators.pairs import HP
from genedup.operators.quality import unmapped_homolog_genes
from genedup.operators.similarity import SCORE_COLUMNS

AGE = "hp_subtype_ordinal"


def closest_paralog(pairs: DataFrame) -> DataFrame:
    """(hgnc_id, closest_id, identity, mutual): each gene's partner with the greatest identity in both directions.

    The identity of a pair row is the smaller of its two; ties go to the smallest id. ``mutual`` says whether
    the two genes choose each other. The choice is a minimum, reduced map-side, so hub genes cost nothing extra.
    """
    known = F.col("hp_perc_id").isNotNull() & F.col("hp_perc_id_r1").isNotNull()
    far = (-F.least("hp_perc_id", "hp_perc_id_r1")).alias("far")
    best = (pairs.where(known & (F.col("hgnc_gene_id") != F.col("hp_hgnc_gene_id")))
            .groupBy(F.col("hgnc_gene_id").alias("hgnc_id")).agg(F.min(F.struct(far, "hp_hgnc_gene_id")).alias("best"))
            .select("hgnc_id", F.col("best.hp_hgnc_gene_id").alias("closest_id"), (-F.col("best.far")).alias("identity")))
    back = best.select(F.col("closest_id").alias("hgnc_id"), F.col("hgnc_id").alias("closest_id"), F.lit(True).alias("mutual"))
    return best.join(back, ["hgnc_id", "closest_id"], "left").select(
        "hgnc_id", "closest_id", "identity", F.coalesce("mutual", F.lit(False)).alias("mutual"))


def scorable_share(scored: DataFrame) -> DataFrame:
    """Per age and branch, how many of the age's distinct Entrez pairs have a score.

    ``scored`` has each (hp_subtype_ordinal, entrez_gene, entrez_paralog) once, with one score column per branch.
    """
    counts = scored.groupBy(AGE).agg(F.count(F.lit(1)).alias("n_pairs"), *(F.count(name).alias(name) for name in SCORE_COLUMNS.values()))
    branches = F.array(*(F.struct(F.lit(b).alias("ontology"), F.col(name).alias("n_scored")) for b, name in SCORE_COLUMNS.items()))
    return (counts.select(AGE, "n_pairs", F.inline(branches))
            .select(AGE, "ontology", "n_pairs", "n_scored", (F.col("n_scored") / F.col("n_pairs")).alias("share")))


def close_entrez_pairs(aged_pairs: DataFrame, threshold: float = 50) -> DataFrame:
    """Distinct (entrez_gene, entrez_paralog) of different genes with both identities at the threshold or above."""
    return (aged_pairs.where(passes_two_way(threshold) & (F.col("entrez_gene") != F.col("entrez_paralog")))
            .select("entrez_gene", "entrez_paralog").distinct())


def genes_with_close_duplicates(registry: DataFrame, pairs: DataFrame, threshold: float = 50) -> DataFrame:
    """(entrez_id, close) per Entrez id: whether a gene with that id has another gene at the threshold both ways."""
    close = (pairs.where(passes_two_way(threshold) & (F.col("hgnc_gene_id") != F.col("hp_hgnc_gene_id")))
             .select(F.col("hgnc_gene_id").alias("hgnc_id"), F.lit(True).alias("found")).distinct())
    return (registry.where("entrez_id is not null").select("hgnc_id", "entrez_id").join(close, "hgnc_id", "left")
            .groupBy("entrez_id").agg(F.coalesce(F.max("found"), F.lit(False)).alias("close")))


def propose_gene_terms(close: DataFrame, terms: DataFrame) -> DataFrame:
    """For genes without terms in a branch, the terms of their close paralog genes, with their support.

    ``close`` has distinct (entrez_gene, entrez_paralog), ``terms`` distinct (entrez_id, ontology, term).
    ``share`` is the part of the close genes annotated in the branch that carry the term.
    """
    annotated = terms.select("entrez_id", "ontology").distinct()
    branches = F.explode(F.array(*map(F.lit, BRANCHES))).alias("ontology")
    lacking = (close.select("*", branches)
               .join(annotated.withColumnRenamed("entrez_id", "entrez_gene"), ["entrez_gene", "ontology"], "left_anti"))
    of_partner = ["entrez_paralog", "ontology"]
    support = (lacking.join(terms.withColumnRenamed("entrez_id", "entrez_paralog"), of_partner)
               .groupBy("entrez_gene", "ontology", "term").agg(F.count(F.lit(1)).alias("n_support")))
    partners = (lacking.join(annotated.withColumnRenamed("entrez_id", "entrez_paralog"), of_partner, "left_semi")
                .groupBy("entrez_gene", "ontology").agg(F.count(F.lit(1)).alias("n_annotated")))
    return support.join(partners, ["entrez_gene", "ontology"]).select(
        F.col("entrez_gene").alias("entrez_id"), "ontology", "term", "n_support", "n_annotated",
        (F.col("n_support") / F.col("n_annotated")).alias("share"))


def _name(text: str) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def recover_unmapped_genes(registry: DataFrame, homologs: DataFrame) -> DataFrame:
    """Homolog genes that the registry lacks, matched by name to registry genes without an Ensembl id.

    Case and outer white space of names are ignored. ``unambiguous`` marks matches whose two genes have no other.
    """
    unmapped = unmapped_homolog_genes(registry, homologs)
    ends = F.explode(F.array(
        F.struct(F.col("ensembl_gene_id").alias("ensembl_id"), _name("external_gene_name").alias("name")),
        F.struct(F.col(f"{HP}ensembl_gene").alias("ensembl_id"), _name(f"{HP}associated_gene_name").alias("name"))))
    names = homologs.select(ends.alias("e")).select("e.*").where("name <> ''").distinct()
    genes = registry.where(F.coalesce(_name("ensembl_gene_id"), F.lit("")) == "").select("hgnc_id", "symbol", _name("symbol").alias("name"))
    found = (unmapped.join(names, "ensembl_id").join(genes, "name")
             .select("ensembl_id", "hgnc_id", "symbol", "n_as_source", "n_as_paralog").distinct())
    alone = [F.count(F.lit(1)).over(Window.partitionBy(key)) == 1 for key in ("ensembl_id", "hgnc_id")]
    return found.withColumn("unambiguous", alone[0] & alone[1])


def release_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Pairs whose coding pair rows differ between two releases: added, removed or changed.

    Rows are compared as sets, null equal to null. For changed pairs two flags tell whether the ages or the
    identities differ.
    """
    pair = ["hgnc_gene_id", "hp_hgnc_gene_id"]
    both = new.withColumn("side", F.lit(1)).unionByName(old.withColumn("side", F.lit(2)))
    rows = both.groupBy(new.columns).agg(F.max(F.col("side") == 1).alias("in_new"), F.max(F.col("side") == 2).alias("in_old"))

    def differs(*columns: str) -> Column:
        value = F.struct(*columns)
        of_all = F.count_distinct(value)
        return (of_all != F.count_distinct(F.when(F.col("in_new"), value))) | (of_all != F.count_distinct(F.when(F.col("in_old"), value)))

    compared = rows.groupBy(pair).agg(
        F.max("in_new").alias("has_new"), F.max("in_old").alias("has_old"), F.max(F.col("in_new") != F.col("in_old")).alias("other"),
        differs(AGE).alias("age"), differs("hp_perc_id", "hp_perc_id_r1").alias("identity"))
    change = F.when(~F.col("has_old"), "added").when(~F.col("has_new"), "removed").otherwise("changed")
    return compared.where("other").select(*pair, change.alias("change"), *(
        F.when(F.col("has_new") & F.col("has_old"), F.col(c)).alias(f"{c}_changed") for c in ("age", "identity")))
