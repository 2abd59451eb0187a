"""What became of duplicated genes: how fast they changed, where they lie, and which functions both kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genedup.operators.ontology import annotations_in_graph, term_numbers
from genedup.operators.pairs import HP, ensembl_lookup
from genedup.operators.paralog_stats import MAIN_CHROMOSOMES
from genedup.operators.similarity import unordered_pairs

AGE = "hp_subtype_ordinal"


def identity_for_age(pairs: DataFrame) -> DataFrame:
    """Each pair's identity next to the median of its age, and its distance from it in median absolute deviations.

    The identity of a row is the smaller of its two, that of a pair the greatest among its rows. A null age is an age of
    its own. Medians are exact: they are taken from counts per age and identity, which are few however many pairs there are.
    """
    known = F.col("hp_perc_id").isNotNull() & F.col("hp_perc_id_r1").isNotNull()
    rows = (pairs.where(known & (F.col("hgnc_gene_id") != F.col("hp_hgnc_gene_id"))).groupBy("hgnc_gene_id", "hp_hgnc_gene_id", AGE)
            .agg(F.max(F.least("hp_perc_id", "hp_perc_id_r1")).alias("identity")))
    counts = rows.groupBy(F.col(AGE).alias("age"), "identity").agg(F.count(F.lit(1)).alias("n"))
    medians = counts.groupBy(F.col("age").alias("of")).agg(F.percentile("identity", 0.5, F.col("n")).alias("age_median"))
    away = F.abs(F.col("identity") - F.col("age_median"))
    usual = (counts.join(medians, F.col("age").eqNullSafe(F.col("of"))).groupBy("age", "age_median")
             .agg(F.percentile(away, 0.5, F.col("n")).alias("spread")))
    deviation = F.when(F.col("spread") != 0, (F.col("identity") - F.col("age_median")) / F.nullif("spread", F.lit(0.0)))
    return rows.join(usual, F.col(AGE).eqNullSafe(F.col("age"))).select(
        "hgnc_gene_id", "hp_hgnc_gene_id", AGE, "identity", "age_median", "spread", deviation.alias("deviation"))


def local_duplication_by_age(registry: DataFrame, homologs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per age, the share of gene pairs on one chromosome, and the share among all pairs its genes could form.

    Only genes with one known main chromosome count. Chance pairs follow from the number of genes per chromosome, so
    none are formed.
    """
    name = F.col(f"{HP}chromosome")
    places = (homologs.where(name.isin(*MAIN_CHROMOSOMES)).groupBy(F.col(f"{HP}ensembl_gene").alias("_hgnc_id_key"))
              .agg(F.min(name).alias("chromosome"), F.max(name).alias("other")).where("chromosome = other").drop("other"))
    genes = ensembl_lookup(registry, "hgnc_id").join(places, "_hgnc_id_key").select("hgnc_id", "chromosome")
    one, two = (genes.select(F.col("hgnc_id").alias(gene), F.col("chromosome").alias(place)) for gene, place in (("low", "low_place"), ("high", "high_place")))
    ends = pairs.where("hgnc_gene_id <> hp_hgnc_gene_id").select(
        AGE, F.least("hgnc_gene_id", "hp_hgnc_gene_id").alias("low"), F.greatest("hgnc_gene_id", "hp_hgnc_gene_id").alias("high")).distinct()
    placed = ends.join(one, "low").join(two, "high")
    found = placed.groupBy(AGE).agg(F.count(F.lit(1)).alias("n_pairs"), F.count_if(F.col("low_place") == F.col("high_place")).alias("n_same"))
    members = placed.select(AGE, F.explode(F.array(F.struct(F.col("low").alias("gene"), F.col("low_place").alias("place")),
                                                   F.struct(F.col("high").alias("gene"), F.col("high_place").alias("place")))).alias("m")).distinct()
    n, total = F.col("n"), F.sum("n")
    chance = (members.groupBy(F.col(AGE).alias("age"), "m.place").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("age").agg((F.sum(n * (n - 1)) / (total * (total - 1))).alias("expected")))
    return found.join(chance, F.col(AGE).eqNullSafe(F.col("age"))).select(
        AGE, "n_pairs", "n_same", (F.col("n_same") / F.col("n_pairs")).alias("share"), "expected")


def term_retention(entrez_pairs: DataFrame, terms: DataFrame, closure: DataFrame) -> DataFrame:
    """Per branch and term, the duplicate pairs where one gene has the term, where both have it, and their ratio.

    A gene has the ancestors of its terms too. ``expected`` is the ratio if partners were unrelated. Genes count once per
    term, weighted by their number of pairs; only terms that both genes of a pair have become rows per pair.
    """
    numbers = term_numbers(closure)
    above = (closure.select("ontology", "term", "ancestor").join(numbers.withColumnRenamed("term", "ancestor"), ["ontology", "ancestor"])
             .groupBy("ontology", "term").agg(F.array_sort(F.collect_list("number")).alias("above")))
    held = (annotations_in_graph(terms, closure).join(above, ["ontology", "term"])
            .groupBy("ontology", "entrez_id").agg(F.array_distinct(F.flatten(F.collect_list("above"))).alias("held")))
    low, high = (held.select("ontology", F.col("entrez_id").alias(gene), F.col("held").alias(f"{gene}_held")) for gene in ("gene_lo", "gene_hi"))
    pairs = unordered_pairs(entrez_pairs).select("gene_lo", "gene_hi").join(low, "gene_lo").join(high, ["ontology", "gene_hi"])
    ends = pairs.select("ontology", F.explode(F.array("gene_lo", "gene_hi")).alias("entrez_id"))
    of_gene = ends.groupBy("ontology", "entrez_id").agg(F.count(F.lit(1)).alias("n"))
    once = of_gene.join(held, ["ontology", "entrez_id"]).select("ontology", F.explode("held").alias("number"), "n")
    counted = once.groupBy("ontology", "number").agg(F.sum("n").alias("n_ends"))
    both = (pairs.select("ontology", F.explode(F.array_intersect("gene_lo_held", "gene_hi_held")).alias("number"))
            .groupBy("ontology", "number").agg(F.count(F.lit(1)).alias("n_both")))
    totals = of_gene.groupBy("ontology").agg(F.sum("n").alias("all_ends"))
    n_both, p = F.coalesce("n_both", F.lit(0).cast("long")), F.col("n_ends") / F.col("all_ends")
    out = counted.join(both, ["ontology", "number"], "left").join(totals, "ontology").join(numbers, ["ontology", "number"])
    return out.select("ontology", "term", (F.col("n_ends") - n_both).alias("n_either"), n_both.alias("n_both"),
                      (n_both / (F.col("n_ends") - n_both)).alias("retention"), (p / (2 - p)).alias("expected"))
