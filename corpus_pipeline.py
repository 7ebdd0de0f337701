"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. The first four filter rows and preserve
the input schema. Both classifiers are trained on the documents and labels in the corpus directory,
so a document's prediction does not depend on upstream filtering.

Every stage processes text without truncation, allows extra columns with any name, and returns no
rows for empty input. The classifiers treat duplicate rows identically, regardless of ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourledger.llm import curation
from hourledger.llm.jobs import build_packing_plan, read_table
from hourledger.llm.language_id import train_language_identifier
from hourledger.llm.toxicity import train_toxicity_model
from hourledger.scratch import materialize, short_lived, create_scratch_folder


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language."""
    model = train_language_identifier(read_table(spark, sf_dir, "documents"))
    return curation.drop_ambiguous_language(docs, model)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return curation.drop_toxic(docs, train_toxicity_model(examples, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest ID. Rows with a null ID are kept."""
    return curation.drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster. Rows with a null ID or no words are kept."""
    return curation.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences; null text yields only the end-of-text token."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", filter_language),
    ("toxicity", filter_toxicity),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in `sf_dir`, materializing the output of each stage."""
    *filters, (_, pack) = STAGES
    output_dir = create_scratch_folder(spark, "corpus")
    with short_lived():
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize(pack(spark, docs, sf_dir), output_dir)
