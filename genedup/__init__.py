"""genedup: duplicated-gene analytics as Spark DataFrame jobs.

Map gene identifiers, rank paralog pairs by duplication age, count each gene's relatives across
sequence-identity thresholds, extract protein-domain sets, and score the functional similarity of
gene pairs over the Gene Ontology. Every operator is a plain ``DataFrame -> DataFrame`` function;
``genedup.plans`` wires them into the named jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
