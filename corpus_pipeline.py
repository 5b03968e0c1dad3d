"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT [WORK_DIR]

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and
``labels`` tables. Every stage except the last preserves its input columns. See each stage's
underlying operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.exact_dedup import drop_exact_duplicates
from farehouse.llm.mixing import mix_sources
from farehouse.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from farehouse.llm.queries import read_table, toxicity_model
from farehouse.llm.simhash import drop_near_duplicates
from farehouse.operators.relational import union_all
from farehouse.runtime import get_session, create_scratch_folder
from farehouse.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, weighting each source by the square root of its size."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, pack the chunks into sequences and checksum their token ids."""
    return pack_chunks(chunk_documents(docs)).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    Output goes to shared scratch space, or to ``work_dir``, which lets an interrupted run resume
    after its last completed stage. Reusing a ``work_dir`` with different input raises an error.
    """
    work_folder = Folder(spark, work_dir or create_scratch_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    if work_dir:
        _bind_work_dir_to_inputs(
            work_folder, [docs, read_table(spark, sf_dir, "labels")]
        )
    for name, stage in STAGES:
        stage_folder = work_folder / name
        if "_finished" not in stage_folder:
            attempt = f"attempt-{len(stage_folder.names())}"
            stage(spark, docs, sf_dir).write.parquet((stage_folder / attempt).path)
            stage_folder.create_text("_finished", attempt)
        docs = spark.read.parquet(
            (stage_folder / stage_folder.read_text("_finished")).path
        )
    return docs


def _bind_work_dir_to_inputs(work_folder: Folder, tables: list[DataFrame]) -> None:
    """Record or verify a fingerprint of the input files' paths, sizes and modification times."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    hashes_df = union_all(
        table.select(file_hash.alias("file")) for table in tables
    ).distinct()
    fingerprint = str(hashes_df.agg(F.bit_xor("file")).first()[0])
    if "_input" not in work_folder:
        work_folder.create_text("_input", fingerprint)
    elif work_folder.read_text("_input") != fingerprint:
        raise ValueError(
            f"{work_folder.path} holds the stages of other input. Choose a new work folder."
        )


def main() -> None:
    """Run the pipeline and write its padded sequences."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "work_dir", nargs="?", help="keeps each stage, so that a run can resume"
    )
    args = parser.parse_args()
    chunks_df = run(get_session(), args.data_dir, args.work_dir)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
