"""Five-stage pipeline from raw documents to packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input schema.
In every stage, rows with a null or duplicate ``doc_id`` are handled as in ``Corpus.of``, texts are
never truncated, extra columns are passed through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageloom.llm.corpus import Corpus
from pageloom.llm.decontamination import remove_contaminated
from pageloom.llm.jaccard_join import cluster_similar_documents
from pageloom.llm.packing import assemble_sequences, split_into_pieces
from pageloom.llm.quality.classifier import classify_quality
from pageloom.llm.queries import build_packing_plan, trusted_documents
from pageloom.llm.substring_dedup import trim_documents
from pageloom.llm.workspace import settle
from pageloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts, and perplexity outliers relative to the trusted documents."""
    corpus = Corpus.of(docs)
    classified_df = classify_quality(corpus, trusted_documents(spark, sf_dir))
    return corpus.without(classified_df.filter("NOT keep"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by 5-word shingle similarity, keeping each cluster's min id and blank texts."""
    corpus = Corpus.of(docs)
    clusters_df = cluster_similar_documents(corpus, shingle_words=5, threshold=0.8)
    return corpus.without(clusters_df.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 20+ words, keeping the first occurrence; null texts stay null."""
    # Materialize here, or the caller's action would send texts to Python a partition per batch.
    return settle(trim_documents(docs, window=20))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% of their words in benchmark passages; null texts are kept."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences; a null text yields only its end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage.

    Returns the packing plan, which gives the position of every document piece. If a new ``out_dir``
    is given, each stage's output is saved there under the stage name, and the training token ids
    under ``sequences``.
    """
    docs = cleaned_df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        cleaned_df = docs
        docs = settle(stage(spark, docs, sf_dir), out_dir and f"{out_dir}/{name}")
    if out_dir:
        plan_df = docs.select("doc_id", "start", "sequence_id", "offset", "cost")
        pieces_df = split_into_pieces(cleaned_df).join(plan_df, ["doc_id", "start"])
        settle(assemble_sequences(pieces_df), f"{out_dir}/sequences")
    return docs
