"""Fixed schemas of the input tables and of the saved outputs.

Inputs are bound by column name and cast to these types, so a file with extra columns or another
column order reads the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REGISTRY = _schema(
    ("hgnc_id", StringType()), ("symbol", StringType()), ("name", StringType()),
    ("locus_type", StringType()), ("ensembl_gene_id", StringType()), ("entrez_id", LongType()),
    ("date_modified", TimestampType()),
)

HOMOLOGS = _schema(
    ("ensembl_gene_id", StringType()), ("external_gene_name", StringType()),
    ("hsapiens_paralog_ensembl_gene", StringType()), ("hsapiens_paralog_associated_gene_name", StringType()),
    ("hsapiens_paralog_chromosome", StringType()), ("hsapiens_paralog_subtype", StringType()),
    ("hsapiens_paralog_orthology_type", StringType()), ("hsapiens_paralog_perc_id", DoubleType()),
    ("hsapiens_paralog_perc_id_r1", DoubleType()), ("hsapiens_paralog_paralogy_confidence", IntegerType()),
)

DOMAINS = _schema(
    ("hgnc_id", StringType()), ("ensembl_transcript_id", StringType()), ("interpro", StringType()),
    ("interpro_description", StringType()), ("pfam", StringType()),
)

DOMAINS_OTHER = _schema(
    ("hgnc_id", StringType()), ("ensembl_transcript_id", StringType()), ("pirsf", StringType()), ("prints", StringType()),
    ("scanprosite", StringType()), ("pfscan", StringType()), ("smart", StringType()), ("superfamily", StringType()),
    ("tigrfam", StringType()),
)

GO_TERMS = _schema(
    ("term", StringType()), ("ontology", StringType()), ("name", StringType()), ("is_obsolete", BooleanType()),
)

GO_EDGES = _schema(
    ("ontology", StringType()), ("term", StringType()), ("parent", StringType()), ("relation", StringType()),
)

GO_ANNOTATIONS = _schema(
    ("entrez_id", LongType()), ("term", StringType()), ("evidence", StringType()), ("ontology", StringType()),
    ("assigned_by", StringType()), ("annotated_at", TimestampType()),
)

INPUTS = {
    "registry": REGISTRY,
    "homologs": HOMOLOGS,
    "homologs_previous": HOMOLOGS,
    "domains": DOMAINS,
    "domains_previous": DOMAINS,
    "domains_other": DOMAINS_OTHER,
    "go_terms": GO_TERMS,
    "go_edges": GO_EDGES,
    "go_annotations": GO_ANNOTATIONS,
}

# Columns that a table cannot go without, where these are fewer than all.
REQUIRED = {"registry": ["hgnc_id", "symbol", "ensembl_gene_id", "entrez_id"]}

# Directed protein-coding pair table, as saved by the paralog job.
PAIRS = _schema(
    ("hgnc_gene_id", StringType()), ("hp_hgnc_gene_id", StringType()), ("hp_subtype", StringType()),
    ("hp_subtype_ordinal", StringType()), ("hp_orthology_type", StringType()), ("hp_perc_id", DoubleType()),
    ("hp_perc_id_r1", DoubleType()), ("hp_paralogy_confidence", IntegerType()),
)

PROFILE = _schema(
    ("hgnc_id", StringType()), ("symbol", StringType()), ("ensembl_gene_id", StringType()),
    ("hp_subtype_ordinal", StringType()), ("n_ge_0", LongType()), ("n_ge_10", LongType()),
    ("n_ge_20", LongType()), ("n_ge_30", LongType()), ("n_ge_40", LongType()), ("n_ge_50", LongType()),
)

SIMILARITY = _schema(
    ("entrez_gene", LongType()), ("entrez_paralog", LongType()), ("sim_bp", DoubleType()),
    ("sim_mf", DoubleType()), ("sim_cc", DoubleType()),
)

DOMAIN_LINKS = _schema(("source", StringType()), ("hgnc_id", StringType()), ("domain", StringType()))


def bind_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its type; absent columns become null."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
