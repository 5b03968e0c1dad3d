"""Queries that run each corpus operator on a full table. Each takes ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``pages`` and ``embeddings`` Parquet tables.
Queries return summaries by id; call the operators directly for texts, spans, records and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.exact_dedup import find_exact_duplicates
from farehouse.llm.language_model import fit_language_model
from farehouse.llm.mixing import compute_repetition_rates, resample_documents
from farehouse.llm.packing import chunk_documents, pack_chunks
from farehouse.llm.personal_data import BASE_KINDS, find_personal_data
from farehouse.llm.simhash import find_near_duplicates
from farehouse.llm.token_counts import count_tokens
from farehouse.llm.top_k import quantize, top_k_search
from farehouse.llm.toxicity import ToxicityModel, fit_toxicity
from farehouse.llm.warc import extract_page_metadata, read_warc, write_warc
from farehouse.runtime import create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether ``doc_id`` hashes to ``fold``, using the CRC-32 of its string. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with a recurrent model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 5)
    scores = fit_language_model(docs.filter(~is_held_out)).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, plus counts and a digest of emails, IPs, cards and phones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC to shared scratch space, read them back and return their metadata."""
    archive_dir = f"{create_scratch_folder(spark)}/archives"
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return extract_page_metadata(read_warc(spark, archive_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag those over 512 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size.

    The corpus size is preserved. Each output row also includes its source's ``rate``, its ``copy``
    number and its ``shuffle_key``.
    """
    docs = read_table(spark, data_dir, "documents").drop("rate", "copy", "shuffle_key")
    return resample_documents(docs, compute_repetition_rates(docs)).select(
        "doc.*", "rate", "copy", "shuffle_key"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(2, 4))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    predictions = toxicity_model(spark, data_dir).classify(
        read_table(spark, data_dir, "documents")
    )
    return predictions.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with identical text, along with the group size."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    chunks = chunk_documents(read_table(spark, data_dir, "documents"))
    packed = pack_chunks(chunks, summary=F.crc32).withColumnRenamed("ids", "ids_crc32")
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate component."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
