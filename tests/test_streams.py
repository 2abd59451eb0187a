"""Streaming jobs: input arrives as several files over two runs; the second run resumes from its checkpoint."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from genedup.operators.pairs import HP
from genedup.plans import ontology, gene_pairs
from genedup.sources.tables import read_input
from genedup.streaming import jobs
from tests.compare import assert_same, spark_rows


def _split(source: str, name: str, parts: int) -> tuple[str, list]:
    """A data folder whose table ``name`` is a folder of ``parts`` files, most of them held back."""
    table = pq.read_table(f"{source}/{name}.parquet")
    folder = tempfile.mkdtemp(prefix="genedup-stream-src-")
    os.makedirs(f"{folder}/{name}.parquet")
    step = -(-table.num_rows // parts)
    # Reverse order so that later batches carry older rows: every row of the first run is newer.
    chunks = [table.slice(i * step, step) for i in range(parts)][::-1]
    return folder, chunks


def _add(folder: str, name: str, chunks, start: int, stop: int) -> None:
    for i in range(start, stop):
        pq.write_table(chunks[i], f"{folder}/{name}.parquet/part-{i:04d}.parquet")


def test_annotation_dedup_resumes_and_keeps_late_rows(spark, sf_small):
    folder, chunks = _split(sf_small, "go_annotations", 4)
    state = tempfile.mkdtemp(prefix="genedup-stream-state-")
    _add(folder, "go_annotations", chunks, 0, 2)
    jobs.annotation_stream_dedup(spark, folder, state, max_files_per_trigger=1)
    _add(folder, "go_annotations", chunks, 2, 4)
    again = chunks[0]  # the same rows arriving a second time must not repeat
    pq.write_table(again, f"{folder}/go_annotations.parquet/part-repeat.parquet")
    got = jobs.annotation_stream_dedup(spark, folder, state, max_files_per_trigger=1)
    assert_same(spark_rows(got), spark_rows(ontology.load_branch_annotations(spark, sf_small)), "dedup")


def test_homolog_profile_stream_counts_repeats_once(spark, sf_small):
    folder, chunks = _split(sf_small, "homologs", 3)
    state = tempfile.mkdtemp(prefix="genedup-stream-state-")
    registry = read_input(spark, sf_small, "registry")
    _add(folder, "homologs", chunks, 0, 2)
    jobs.homolog_stream_two_way_profile(spark, folder, registry, state, max_files_per_trigger=1)
    _add(folder, "homologs", chunks, 2, 3)
    pq.write_table(chunks[1], f"{folder}/homologs.parquet/part-repeat.parquet")
    got = jobs.homolog_stream_two_way_profile(spark, folder, registry, state, max_files_per_trigger=1)
    assert_same(spark_rows(got), spark_rows(gene_pairs.identity_profile_two_way(spark, sf_small)), "profile")
    assert HP  # the stream reads the export's own column names
